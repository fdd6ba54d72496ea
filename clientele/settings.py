"""Default parameters of the analyses, in one place.

Every operator takes these as arguments; the values here are the ones the
reports use unless a caller passes others.
"""

import datetime as dt

# Day numbers are counted from this epoch in the compact day-offset table.
EPOCH = dt.date(2018, 1, 1)
# Snapshot day for recency in the segmentation features.
AS_OF = dt.date(2020, 9, 22)
# Lifetime-value windows: history ends on the cutoff (inclusive), the target
# window is the 84 days after it, ending on TARGET_END (inclusive).
CUTOFF = dt.date(2020, 6, 30)
TARGET_END = dt.date(2020, 9, 22)
TARGET_DAYS = 84

# The five segmentation features, in the order of a centre's coordinates.
SEGMENT_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "category_diversity",
    "avg_transaction_value",
)
# The four history features the lifetime-value models use.
LTV_FEATURES = ("recency", "frequency", "monetary", "category_diversity")

# Segment names by rank of mean monetary value, highest first.
SEGMENT_NAMES = (
    "Loyal High-Spenders",
    "Category Loyalists",
    "Seasonal Bargain Hunters",
    "One-Time Buyers",
)

SEED = 42
K_SEGMENTS = 4
SILHOUETTE_SAMPLE = 10_000
HOLDOUT_FRACTION = 0.2
GBT_TREES = 150
GBT_DEPTH = 3
GBT_LEARNING_RATE = 0.1
HISTOGRAM_BINS = 40
SPENDING_TIERS = 4
# Days after which past forecasts are compared with what customers then spent.
BACKTEST_CUTOFFS = (dt.date(2019, 10, 22), dt.date(2020, 1, 14), dt.date(2020, 4, 7), CUTOFF)
# Extra share that a simulated campaign makes customers spend.
CAMPAIGN_UPLIFT = 0.1
RECOMMENDATIONS = 3
# Numbers of segments tried when looking for the best one.
SEGMENT_COUNTS = range(2, 9)
# Relative and absolute tolerance when reconciling monetary amounts.
MONETARY_RTOL = 1e-5
MONETARY_ATOL = 1e-6
