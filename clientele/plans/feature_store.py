"""A customer feature table refreshed by merging new batches of lines.

The store keeps two tables that are updated by customer: the ``(customer,
category)`` roll-up of line measures, and the features folded from it. A batch
adds its roll-up to the stored one and then replaces the features of the
customers it names, so history is never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele import settings
from clientele.operators import features as feat
from clientele.session import materialize
from clientele.sources import versions

ROLLUP = (
    "customer_id string, category string, lines bigint, priced_lines bigint, spend double, last_date date"
)
FEATURES = (
    "customer_id string, recency int, frequency bigint, monetary double, "
    "category_diversity bigint, avg_transaction_value double, top_category string"
)


def _path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def apply_batch(lines: DataFrame, store: str, batch: int, as_of: dt.date = settings.AS_OF) -> None:
    """Merge the lines of a batch into the store.

    Batches are numbered in ascending order. Applying one again changes nothing.
    """
    rollup = materialize(feat.category_rollup(feat.line_measures(lines)))
    versions.merge_version(rollup, _path(store, "rollup"), ROLLUP, batch, feat.category_rollup)
    changed = versions.current(lines.sparkSession, _path(store, "rollup"), ROLLUP)
    if len(versions.stored_versions(lines.sparkSession, _path(store, "rollup"))) > 1:  # else the batch is all there is
        changed = changed.join(rollup.select("customer_id").distinct(), "customer_id", "left_semi")
    versions.merge_version(
        feat.features_from_rollup(changed, as_of), _path(store, "features"), FEATURES, batch, versions.latest_totals
    )


def current_features(spark: SparkSession, store: str) -> DataFrame:
    """The stored features over every batch merged so far, one row per customer."""
    return versions.current(spark, _path(store, "features"), FEATURES)
