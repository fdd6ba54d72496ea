"""Fitted operators against brute-force NumPy answers on small inputs."""

import numpy as np
from pyspark.sql import functions as F

from clientele.operators import kmeans, pca, regression, reports, silhouette


def test_pca_fixture(spark):
    df = spark.createDataFrame([(-2.0, -1.0), (-1.0, -2.0), (1.0, 2.0), (2.0, 1.0)], "a double, b double")
    fit = pca.fit_pca(df, ["a", "b"], 2)
    assert np.allclose(fit.components[0], [0.707107, 0.707107], atol=1e-6)
    assert np.allclose(fit.explained_variance_ratio, [0.9, 0.1], atol=1e-9)


def test_pca_matches_numpy_eigh(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    fit = pca.fit_pca(df, ["a", "b", "c", "d"], 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for got, want in zip(fit.components, top):
        assert np.allclose(np.abs(got @ want), 1.0, atol=1e-8)
        assert got[np.argmax(np.abs(got))] > 0


def test_silhouette_fixture_uses_plain_distance(spark):
    df = spark.createDataFrame([("p0", 0, 0.0), ("p1", 0, 1.0), ("p2", 1, 4.0), ("p3", 1, 6.0)], "id string, c int, x double")
    row = silhouette.silhouette(df, ["x"], "c", "id").first()
    assert abs(row["silhouette"] - 0.653734) < 1e-6
    assert row["clusters"] == 2


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(loc=m, size=(40, 3)) for m in (0.0, 3.0, 6.0)])
    lab = np.repeat([0, 1, 2], 40)
    lab[0] = 2  # one stray point
    rows = [(f"k{i}", int(l), *map(float, p)) for i, (l, p) in enumerate(zip(lab, pts))]
    df = spark.createDataFrame(rows, "id string, c int, x double, y double, z double")
    got = silhouette.silhouette(df, ["x", "y", "z"], "c", "id").first()["silhouette"]
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert abs(got - np.mean(s)) < 1e-9


def test_hash_sample_is_smallest_digests(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    got = {r["k"] for r in silhouette.hash_sample(df, "k", 50, 42).collect()}
    import hashlib

    want = sorted(range(500), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:50]
    assert got == {str(i) for i in want}


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(7)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.5, size=(50, 2)) for c in centers])
    truth = np.repeat(np.arange(4), 50)
    df = spark.createDataFrame([(int(t), float(a), float(b)) for t, (a, b) in zip(truth, pts)], "t int, x double, y double")
    got = kmeans.kmeans_labels(df, ["x", "y"], 4, 42).collect()
    pairs = {(r["t"], r["cluster"]) for r in got}
    assert len(pairs) == 4  # each planted group maps to exactly one cluster
    assert len({c for _, c in pairs}) == 4


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 4))
    y = 3.0 + x @ np.array([1.5, -2.0, 0.5, 4.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame(
        [(*map(float, r), float(t)) for r, t in zip(x, y)],
        "recency double, frequency double, monetary double, category_diversity double, future_spend double",
    )
    fit = regression.fit_linear(df, "future_spend")
    design = np.hstack([np.ones((200, 1)), x])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose([fit.intercept, *fit.coefficients], want, atol=1e-8)


def test_boosting_beats_least_squares_on_a_step(spark):
    rng = np.random.default_rng(13)
    x = rng.uniform(0, 10, size=(300, 4))
    y = np.where(x[:, 0] > 5, 100.0, 0.0) + rng.normal(scale=1.0, size=300)
    df = spark.createDataFrame(
        [(f"c{i}", *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
        "customer_id string, recency double, frequency double, monetary double, category_diversity double, future_spend double",
    )
    lin = regression.regression_metrics(regression.fit_linear(df, "future_spend").predict(df), "future_spend").first()
    gbt = regression.regression_metrics(regression.fit_boosted(df, "future_spend").predict(df), "future_spend").first()
    assert gbt["rmse"] < lin["rmse"] / 2


def test_trees_see_customers_with_equal_bins_as_one_row(spark, monkeypatch):
    rows = [(i % 5, i % 5, float(i % 5), 1, float(i % 5 + i % 2)) for i in range(1000)] + [(9, 9000, 9e6, 1, 500.0)]
    df = spark.createDataFrame(
        rows, "recency int, frequency int, monetary double, category_diversity int, future_spend double"
    )
    seen, fit = [], regression.GBTRegressor.fit
    monkeypatch.setattr(regression.GBTRegressor, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    found = regression.fit_boosted(df, "future_spend", trees=100).predict(df).groupBy("recency").avg("prediction").collect()
    assert seen == [6]
    expected = {**{i: i + 0.5 for i in range(5)}, 9: 500.0}
    assert all(abs(value - expected[recency]) < 0.1 for recency, value in found)


def test_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(17)
    vals = np.concatenate([rng.normal(size=997), [0.0, 0.0, 3.5]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    rows = reports.equal_width_histogram(df, "v", 40).collect()
    assert [r["bin"] for r in rows] == list(range(1, 41))
    assert sum(r["customers"] for r in rows) == len(vals)
    for r in rows:
        inside = (vals >= r["lo"]) & ((vals < r["hi"]) | ((r["bin"] == 40) & (vals == vals.max())))
        assert r["customers"] == int(inside.sum())


def test_histogram_of_equal_values(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = reports.equal_width_histogram(df, "v", 40).collect()
    assert rows[0]["customers"] == 2 and sum(r["customers"] for r in rows) == 2
