"""Segmentation features and their per-period standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import whole_days

UID = "customer_unique_id"

# The twelve features of the study, in their reported order.
FEATURES_12 = ("Recency", "Frequency", "AvgBasket", "nb_item", "AverageReviewScore",
               "EngagementIndex", "DeliveryDelay", "AvgWeight", "TotalInstallments",
               "ActualDeliveryTime", "boleto_pct", "voucher_pct")
# Nine-feature set: the first seven plus two payment shares.
FEATURES_9 = ("Recency", "Frequency", "AvgBasket", "nb_item", "AverageReviewScore",
              "EngagementIndex", "DeliveryDelay", "boleto_pct", "voucher_pct")
# Seven-feature set.
FEATURES_7 = FEATURES_9[:7]
# Studied configurations: name, feature set, cluster count.
STUDY_CONFIGS = (("F12", FEATURES_12, 12), ("F9", FEATURES_9, 12), ("F7", FEATURES_7, 9))


def _per_key(df: DataFrame, keys: Sequence[str], *aggs) -> DataFrame:
    """Per-key scalars, broadcast: one row per period, so the size is bounded by the calendar."""
    return F.broadcast(df.groupBy(*keys).agg(*aggs))


def feature_recency(df: DataFrame, keys: Sequence[str] = ("period",)) -> DataFrame:
    """``Recency``: whole days from the last order to the latest last order of the key group."""
    keys = list(keys)
    if keys:
        ref = _per_key(df, keys, F.max("LastOrderDate").alias("_ref"))
        out = df.join(ref, keys)
    else:
        out = df.withColumn("_ref", df.agg(F.max("LastOrderDate")).scalar())
    return out.withColumn("Recency", whole_days(F.col("LastOrderDate"), F.col("_ref"))).drop("_ref")


def feature_frequency(df: DataFrame) -> DataFrame:
    return df.withColumn("Frequency", F.col("TotalOrders"))


def feature_basket(df: DataFrame) -> DataFrame:
    """``TotalAmount`` = spend + freight; ``AvgBasket`` = that per valid order."""
    total = (F.col("TotalSpent") + F.col("TotalFreight")).cast("double")
    return (df.withColumn("TotalAmount", total)
            .withColumn("AvgBasket", F.try_divide(F.col("TotalAmount"),
                                                  F.col("TotalOrders").cast("double"))))


def feature_engagement(df: DataFrame) -> DataFrame:
    """Weighted reviews, titles and messages per item bought; can exceed 1."""
    weighted = (F.lit(0.5) * F.col("NumberOfReviews") + F.lit(0.25) * F.col("NumberOfCommentTitles")
                + F.lit(0.25) * F.col("NumberOfComments"))
    return df.withColumn("EngagementIndex",
                         F.try_divide(weighted, F.col("nb_item").cast("double")))


def add_features(clean: DataFrame, keys: Sequence[str] = ("period",)) -> DataFrame:
    """All derived features on the cleaned extract."""
    return (clean.transform(lambda d: feature_recency(d, keys))
            .transform(feature_frequency).transform(feature_basket)
            .transform(feature_engagement))


def select_features(df: DataFrame, features: Sequence[str] = FEATURES_12,
                    keys: Sequence[str] = ("period",)) -> DataFrame:
    """Key columns plus ``features`` as doubles."""
    return df.select(*keys, UID, *[F.col(f).cast("double").alias(f) for f in features])


def prepare_features(clean: DataFrame, features: Sequence[str] = FEATURES_12,
                     keys: Sequence[str] = ("period",)) -> DataFrame:
    """Unscaled feature table from a cleaned extract."""
    return select_features(add_features(clean, keys), features, keys)


def standardize(df: DataFrame, features: Sequence[str] = FEATURES_12,
                keys: Sequence[str] = ("period",)) -> DataFrame:
    """z-scores within each key group, dividing by the population deviation.

    Moments are one small aggregate per group, broadcast back; a feature that is
    constant within its group (min equals max) becomes 0.
    """
    keys = list(keys)
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"_m_{f}"), F.stddev_pop(f).alias(f"_s_{f}"),
                 F.min(f).alias(f"_lo_{f}"), F.max(f).alias(f"_hi_{f}")]
    if keys:
        joined = df.join(_per_key(df, keys, *aggs), keys)
    else:
        joined = df.withColumn("_all", F.lit(0)).join(
            _per_key(df.withColumn("_all", F.lit(0)), ["_all"], *aggs), "_all")
    scaled = [
        F.when(F.col(f).isNull(), F.lit(None).cast("double"))
        .when(F.col(f"_lo_{f}") == F.col(f"_hi_{f}"), F.lit(0.0))
        .otherwise((F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}")).alias(f)
        for f in features
    ]
    others = [c for c in df.columns if c not in features]
    return joined.select(*others, *scaled).select(*df.columns)


def stack_periods(frames: Sequence[DataFrame], tag: str = "period",
                  indexes: Sequence[int] | None = None) -> DataFrame:
    """Append frames tagged with their index, keeping every row (union all).

    ``indexes`` names the frames when some are left out; by default they count from 0.
    """
    out = None
    for i, frame in zip(range(len(frames)) if indexes is None else indexes, frames, strict=True):
        tagged = frame.select(F.lit(i).cast("int").alias(tag),
                              *[c for c in frame.columns if c != tag])
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no frames to stack")
    return out
