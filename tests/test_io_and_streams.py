"""Round trips through files: CSV exports, ingest, streams and merged batches."""

import datetime as dt
import hashlib
import os
import pathlib

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele import settings
from clientele.operators import features, keys
from clientele.operators import transactions as tx
from clientele.plans import feature_store, ingest
from clientele.sources import csv_exports, schemas, sinks, tables, versions
from clientele.streaming import rfm as stream_rfm
from tests.helpers import assert_same_rows


def test_article_csv_reads_by_header_name(spark, scratch_dir):
    # Made-up export: an extra column before the product group and a quoted field.
    path = os.path.join(scratch_dir, "articles.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("article_id,product_type_name,extra,product_group_name\n")
        f.write('0108775015,Vest top,"a, ""quoted"" text",Garment Upper body\n')
        f.write("0108775044,Vest top,x, Denim \n")
        f.write("0108775051,Vest top,y,\n")
    rows = csv_exports.read_article_export(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("0108775015", "Garment Upper body"),
        ("0108775044", " Denim "),
        ("0108775051", None),
    ]


def test_article_csv_round_trip(spark, odd_dir, scratch_dir):
    arts = tables.articles(spark, odd_dir)
    out = os.path.join(scratch_dir, "export")
    csv_exports.write_export(arts.coalesce(1), out)
    back = csv_exports.read_article_export(spark, out)
    want = arts.select("article_id", F.col("product_group_name").alias("category"))
    assert_same_rows(back.collect(), want.collect(), label="csv")


def test_ingest_fails_before_writing_on_bad_day(spark, scratch_dir):
    src = os.path.join(scratch_dir, "exports")
    # Made-up export rows, one with an impossible day.
    lines = spark.createDataFrame(
        [("2020-02-30", "c1", "0100000001", 1.0, 1), ("2020-01-01", "c1", "0100000001", 2.0, 1)],
        schemas.PURCHASE_LINES,
    )
    lines.write.parquet(os.path.join(src, "purchase_lines.parquet"))
    spark.createDataFrame([("c1", 30, "ACTIVE", None, None)], schemas.SHOPPERS).write.parquet(
        os.path.join(src, "shoppers.parquet")
    )
    spark.createDataFrame(
        [("0100000001", 1, "n", "t", "Tops", "c", "d", None)], schemas.ARTICLES
    ).write.parquet(os.path.join(src, "articles.parquet"))
    out = os.path.join(scratch_dir, "out")
    try:
        ingest.ingest(spark, src, out)
    except ValueError as e:
        assert "2020-02-30" in str(e)
    else:
        raise AssertionError("a bad purchase day must stop ingest")
    assert not os.path.exists(os.path.join(out, "transactions"))


def test_ingest_summary(spark, sf001, scratch_dir):
    result = ingest.ingest(spark, sf001, os.path.join(scratch_dir, "out"))
    lines = tables.purchase_lines(spark, sf001)
    assert result.summary["customers"] == tables.shoppers(spark, sf001).count()
    assert result.summary["transactions"] == result.transactions.count() >= lines.count()


def test_dense_keys_do_not_depend_on_partitioning(spark, sf001):
    lines = tables.purchase_lines(spark, sf001)
    a = keys.dense_keys(lines, "customer_id", "i").collect()
    b = keys.dense_keys(lines.repartition(13), "customer_id", "i").collect()
    ids = sorted(r["customer_id"] for r in a)
    assert sorted((r["customer_id"], r["i"]) for r in a) == list(zip(ids, range(len(ids))))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _land(spark, lines, folder, part):
    lines.write.mode("append").parquet(os.path.join(folder, f"wave={part}"))


def test_stream_rfm_survives_restart(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "rfm")
    cp = os.path.join(scratch_dir, "cp")
    lines = tables.purchase_lines(spark, sf001)
    arts = tables.articles(spark, sf001)
    lines.where("t_dat <= '2019-06-30'").repartition(3).write.parquet(os.path.join(landing, "a"))
    stream_rfm.start_customer_rfm(spark, landing + "/*", arts, table, cp, max_files_per_trigger=1).awaitTermination()
    lines.where("t_dat > '2019-06-30'").repartition(2).write.parquet(os.path.join(landing, "b"))
    stream_rfm.start_customer_rfm(spark, landing + "/*", arts, table, cp, max_files_per_trigger=1).awaitTermination()
    got = stream_rfm.read_customer_rfm(spark, table, settings.AS_OF)
    want = features.rfm(tx.transactions(lines, arts), settings.AS_OF)
    assert_same_rows(got.collect(), want.collect(), label="stream rfm")


def test_feature_store_merge_is_idempotent(spark, sf001, scratch_dir):
    lines = tx.transactions(tables.purchase_lines(spark, sf001), tables.articles(spark, sf001))
    split = dt.date(2020, 8, 31)
    store = os.path.join(scratch_dir, "store")
    feature_store.apply_batch(lines.where(F.col("date") <= F.lit(split)), store, 1)
    feature_store.apply_batch(lines.where(F.col("date") > F.lit(split)), store, 2)
    once = feature_store.current_features(spark, store).collect()
    feature_store.apply_batch(lines.where(F.col("date") > F.lit(split)), store, 2)
    twice = feature_store.current_features(spark, store).collect()
    want = features.customer_features(lines, settings.AS_OF).collect()
    assert_same_rows(once, want, label="merged")
    assert_same_rows(twice, once, label="re-applied")


def test_csv_ingest_equals_parquet_ingest(spark, odd_dir, scratch_dir):
    exports = os.path.join(scratch_dir, "csv")
    csv_exports.write_export(tables.purchase_lines(spark, odd_dir), os.path.join(exports, "transactions_train.csv"))
    csv_exports.write_export(tables.shoppers(spark, odd_dir), os.path.join(exports, "customers.csv"))
    csv_exports.write_export(tables.articles(spark, odd_dir), os.path.join(exports, "articles.csv"))
    from_csv = ingest.ingest(spark, exports, os.path.join(scratch_dir, "a"), fmt="csv")
    from_parquet = ingest.ingest(spark, odd_dir, os.path.join(scratch_dir, "b"))
    assert_same_rows(from_csv.transactions.collect(), from_parquet.transactions.collect(), label="tx")
    assert_same_rows(from_csv.customers.collect(), from_parquet.customers.collect(), label="cu")
    assert from_csv.summary == from_parquet.summary


def test_metrics_round_trip_and_report_rounding(spark, scratch_dir):
    from clientele.sources import sinks

    path = os.path.join(scratch_dir, "metrics")
    df = spark.createDataFrame(
        [("Linear Regression", 33.6125, 0.5625), ("Gradient Boosting", 29.3415, 0.6665)],
        "model string, rmse double, r2 double",
    )
    sinks.write_metrics(df, path)
    assert sorted(map(tuple, sinks.read_metrics(spark, path).collect())) == sorted(map(tuple, df.collect()))
    report = {r["model"]: (r["rmse"], r["r2"]) for r in sinks.read_metrics(spark, path, 3).collect()}
    assert report == {"Linear Regression": (33.612, 0.562), "Gradient Boosting": (29.342, 0.666)}


def test_versions_survive_a_batch_that_failed_after_writing(spark, scratch_dir):
    table, schema = os.path.join(scratch_dir, "totals"), "customer_id string, frequency bigint"

    def apply(rows, version):
        def add(both):
            return both.groupBy("customer_id").agg(F.sum("frequency").alias("frequency"))

        versions.merge_version(spark.createDataFrame(rows, schema), table, schema, version, add)
        return dict(map(tuple, versions.current(spark, table, schema).collect()))

    assert versions.current(spark, table, schema).isEmpty()
    assert apply([], 0) == {}
    assert apply([("a", 1), ("b", 2), ("c", 3)], 1) == {"a": 1, "b": 2, "c": 3}
    for _ in range(2):  # the second time as after a lost acknowledgement
        assert apply([("a", 10), ("d", 4)], 2) == {"a": 11, "b": 2, "c": 3, "d": 4}
    os.makedirs(f"{table}/version=7")  # a write that never ended
    for version in range(3, 6):
        apply([("b", 1)], version)
    assert apply([("a", 10), ("d", 4)], 2) == {"a": 11, "b": 5, "c": 3, "d": 4}


def test_a_first_version_is_not_merged_again(spark, scratch_dir):
    table, schema, merges = os.path.join(scratch_dir, "totals"), "customer_id string", []

    def merge(rows):
        merges.append(rows)
        return rows.distinct()

    for version in range(3):
        versions.merge_version(spark.createDataFrame([("a",)], schema), table, schema, version, merge)
        assert len(merges) == version
    assert versions.current(spark, table, schema).count() == 1


def test_an_update_stores_its_changes_and_not_the_whole_table(spark, scratch_dir):
    table, schema = os.path.join(scratch_dir, "visits"), "customer_id string"

    def stored():
        return [r["customer_id"] for r in versions.merged(spark, table, schema, DataFrame.distinct).collect()]

    assert stored() == []
    for version in range(35):
        for _ in range(1 + (version % 15 == 0)):  # some are repeated, as after a lost acknowledgement
            rows = spark.createDataFrame([(f"c{version}",), ("always",)], schema)
            versions.add_changes(rows, table, schema, version, DataFrame.distinct)
    assert sorted(stored()) == sorted(["always", *(f"c{i}" for i in range(35))])
    versions.add_changes(spark.createDataFrame([("late",)], schema), table, schema, 3, DataFrame.distinct)
    assert len(stored()) == 36
    sizes = [spark.read.parquet(f"{table}/version={v}").count() for v in versions.stored_versions(spark, table)]
    assert [v for v, n in enumerate(sizes) if n != 2] == [15, 31] and sizes[15] == sizes[31] == 17


def test_stored_tables_hold_hex_ids_in_half_the_bytes(spark, scratch_dir):
    ids = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(40_000)]
    sinks.write_table(spark.createDataFrame([(i,) for i in ids], "customer_id string").coalesce(1), f"{scratch_dir}/ids")
    stored = sum(f.stat().st_size for f in pathlib.Path(f"{scratch_dir}/ids").glob("*.parquet"))
    assert stored < 0.7 * 64 * len(ids)
    assert {r[0] for r in sinks.read_table(spark, f"{scratch_dir}/ids").collect()} == set(ids)
