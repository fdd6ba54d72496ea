"""Finding secrets in text, with a random forest that removes false positives.

A pattern finds every string that could be a key, token or password. Most are
file names, checksums or serial numbers. The forest tells them apart by what
labelled findings show: length, changes between letters and digits, how much
of the string dictionary words cover, the document's path and the words
around it. All of it is DataFrame and MLlib code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.session import materialize

_QUOTES = "\"'`"
#: Names of settings that hold secrets, with what may follow them before the ``=`` or ``:``.
_NAMED = rf"(?i:passw(?:or)?d|passphrase|pwd|secret|token|key)[\w-]{{0,64}}[{_QUOTES}\]]{{0,2}}\s{{0,32}}"
#: A value ends at its closing quote; without quotes at a space, before closing punctuation or the next setting.
_VALUE = (
    rf"(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')"
    rf"|[^\s{_QUOTES}]+?(?=[,;.)}}\]]{{0,8}}(?:[\s{_QUOTES}]|$)|[&;,][\w.-]{{1,64}}[=:])"
)
#: The password of a URL, the value of a named setting, or sixteen or more characters of keys.
#: The odd groups hold what stands before a password or value.
CANDIDATE = (
    r"(://[^\s/:@]*:)([^\s/]+)(?=@)"
    rf"|(?=[:=])(?<={_NAMED})([:=]++>?\s*+[{_QUOTES}]?+)({_VALUE})"
    r"|(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})"
)
#: Characters put around findings while a text is split into words.
_OPEN, _CLOSE = "\x01", "\x02"
#: Documents in which a word must occur to be in the dictionary.
DICTIONARY_DOCS = 3
#: Labelled findings used for training, about.
MAX_LABELLED = 20_000
HASHED_WORDS = 128
TREES, DEPTH, SEED = 40, 8, 7


def dictionary(docs: DataFrame, min_docs: int = DICTIONARY_DOCS) -> DataFrame:
    """Words of four letters or more that occur in ``min_docs`` texts at least."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0)))
    return docs.select(F.explode(found).alias("word")).groupBy("word").count().where(F.col("count") >= min_docs).select("word")


def _letters(text: Column) -> Column:
    """Runs of letters in lower case; a capital after a small letter starts a new run."""
    parted = F.regexp_replace(text, "([a-z])([A-Z])", "$1 $2")
    return F.transform(F.regexp_extract_all(parted, F.lit("[A-Za-z]+"), F.lit(0)), F.lower)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, place, path, finding, context``: possible secrets and the words around them.

    ``place`` counts the words before the finding. Only texts with a match are
    split into words. Null texts have no findings.
    """
    plain = F.translate("text", _OPEN + _CLOSE, "\x03\x03")
    marked = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "path", F.regexp_replace(plain, CANDIDATE, f"$1$3{_OPEN}$2$4$5{_CLOSE}").alias("marked")
    )
    parts = marked.select(
        "doc_id", "path", F.split("marked", r"\s+").alias("parts"),
        F.regexp_extract_all("marked", F.lit(f"{_OPEN}([^{_CLOSE}]*){_CLOSE}"), F.lit(1)).alias("findings"),
    )
    hits = F.filter(
        F.transform("parts", lambda w, i: F.struct(i.alias("place"), w.alias("word"))),
        lambda x: x["word"].contains(_OPEN),
    )
    near = F.transform(
        hits,
        lambda x: F.array_repeat(
            F.struct(
                x["place"].alias("place"),
                x["word"].alias("word"),
                F.concat_ws(" ", *(F.get("parts", x["place"] + i) for i in (-3, -2, -1, 1))).alias("near"),
            ),
            F.size(F.split(x["word"], _OPEN)) - 1,
        ),
    )
    rows = parts.select(
        "doc_id", "path", F.inline(F.arrays_zip("findings", F.flatten(near).alias("hit")))
    ).toDF("doc_id", "path", "finding", "hit")
    own = F.regexp_replace("hit.word", f"{_OPEN}[^{_CLOSE}]*{_CLOSE}?", " ")
    in_url = F.when(F.col("hit.word").rlike(f"://[^/]*:{_OPEN}"), F.array(F.lit("://"))).otherwise(F.array().cast("array<string>"))
    return rows.select(
        "doc_id", F.col("hit.place").alias("place"), "path", "finding",
        F.concat(_letters(F.col("hit.near")), _letters(own), in_url).alias("context"),
    )


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add what the forest looks at to candidates; ``words`` is the dictionary."""
    runs = found.select("finding").distinct().select("finding", F.explode(_letters(F.col("finding"))).alias("word"))
    covered = materialize(runs.join(words, "word").groupBy("finding").agg(F.sum(F.length("word")).alias("covered")))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("finding", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    size = F.length("finding")
    return found.join(covered, "finding", "left").select(
        *found.columns,
        size.cast("double").alias("length"),
        (F.length(kinds) / size).alias("transitions"),
        (F.length(F.regexp_replace("finding", "[^0-9]", "")) / size).alias("digits"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        F.concat(
            F.transform("context", lambda w: F.concat(F.lit("near:"), w)),
            F.transform(_letters(F.coalesce("path", F.lit(""))), lambda w: F.concat(F.lit("path:"), w)),
        ).alias("terms"),
    )


def train(labelled: DataFrame, words: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit the forest on ``labelled (doc_id, text, path, is_secret)``, texts with one finding each.

    Of a larger table about ``max_labelled`` rows are used, chosen by hash.
    Without labelled findings there is no forest, and None is returned.
    """
    labelled = labelled.where("is_secret is not null")
    share = max_labelled / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labels = sample.select("doc_id", F.col("is_secret").cast("double").alias("label"))
    rows = materialize(features(materialize(candidates(sample)), words).join(labels, "doc_id"))
    if rows.isEmpty():
        return None
    numbers = ["length", "transitions", "digits", "coverage"]
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="hashed", numFeatures=HASHED_WORDS, binary=True),
            VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
            RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED),
        ]
    ).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel | None, words: DataFrame) -> DataFrame:
    """Every candidate of ``docs (doc_id, text, path)`` with the forest's verdict.

    Returns ``doc_id, place, finding, probability, is_secret``. A document
    without candidates has no row. Without a model all candidates are returned,
    with a null verdict.
    """
    found = materialize(candidates(docs))
    if model is None:
        return found.select(
            "doc_id", "place", "finding",
            F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret"),
        )
    scored = model.transform(features(found, words))
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("doc_id", "place", "finding", chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
