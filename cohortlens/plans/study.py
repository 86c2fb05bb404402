"""Feature, drift and segmentation jobs over all periods of the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import distributions as D
from cohortlens.operators import features as X
from cohortlens.operators import segments as S
from cohortlens.operators.cleaning import clean_customer_extract
from cohortlens.operators.features import FEATURES_12, STUDY_CONFIGS
from cohortlens.operators.periods import step_label
from cohortlens.plans.common import for_report, input_version, out_dir, saved, shared_study, study_tables
from cohortlens.plans.extracts import write_extract_files
from cohortlens.sources.store import overwrite_partitions, save_table

UID = "customer_unique_id"
FIXED_K = 12


def feature_recency(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from each cleaned customer's last order to the period's latest one."""
    st = shared_study(spark, root)
    return X.feature_recency(st.cleaning.clean).select("period", UID, "Recency")


def feature_basket(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, total amount with freight, and mean amount per order."""
    st = shared_study(spark, root)
    df = X.feature_basket(X.feature_frequency(st.cleaning.clean))
    return for_report(df.select("period", UID, "Frequency", "TotalAmount", "AvgBasket"))


def feature_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Weighted reviews, titles and messages per item bought."""
    st = shared_study(spark, root)
    return for_report(X.feature_engagement(st.cleaning.clean).select("period", UID,
                                                                     "EngagementIndex"))


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """The unscaled twelve-feature table, saved partitioned by period."""
    st = shared_study(spark, root)
    return for_report(st.features)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Per-period z-scores of the twelve features, saved partitioned by period."""
    st = shared_study(spark, root)
    return for_report(st.scaled)


def stack_periods(spark: SparkSession, root: str) -> DataFrame:
    """All periods' feature frames in one long table; as they are saved together, one scan reads them with their tag."""
    st = shared_study(spark, root)
    return for_report(st.features.select("period", UID, "Recency", "AvgBasket", "DeliveryDelay"))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, exact median and sample deviation per period and unscaled feature."""
    st = shared_study(spark, root)
    return for_report(D.feature_stats(st.features))


def feature_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sketch median and sample deviation per period and unscaled feature."""
    st = shared_study(spark, root)
    return for_report(D.feature_stats_approx(st.features))


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Automatic-width bin counts per period and unscaled feature."""
    st = shared_study(spark, root)
    return for_report(D.feature_histograms(st.features))


def ks_two_sample(spark: SparkSession, root: str) -> DataFrame:
    """KS test per unscaled feature between periods 0 and 14."""
    st = shared_study(spark, root)
    a = st.features.where(F.col("period") == 0)
    b = st.features.where(F.col("period") == 14)
    return for_report(D.ks_two_sample(a, b))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """KS drift of scaled features in each later period against period 0, saved."""
    st = shared_study(spark, root)
    drift = save_table(D.feature_drift(st.scaled), f"{out_dir(spark, root, 'feature_drift')}/drift")
    return for_report(drift)


def feature_drift_raw(spark: SparkSession, root: str) -> DataFrame:
    """KS drift of unscaled features in each later period against period 0."""
    st = shared_study(spark, root)
    return for_report(D.feature_drift(st.features))


def feature_drift_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based KS drift of unscaled features, for very large populations."""
    st = shared_study(spark, root)
    return for_report(D.feature_drift_approx(st.features))


def drift_summary(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Most drifted scaled feature and count of features with p < alpha, per period."""
    st = shared_study(spark, root)
    return for_report(D.drift_summary(D.feature_drift(st.scaled), alpha))


def fit_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means (k 12, ten starts) on period 0's scaled features; centroids saved as a table."""
    st = shared_study(spark, root)
    fit = S.fit_segments(st.scaled, FEATURES_12, 12)
    table = save_table(S.segment_sizes(st.scaled, fit),
                       f"{out_dir(spark, root, 'fit_segments')}/centroids")
    return for_report(table)


def _fixed_labels(st, features=FEATURES_12, k: int = FIXED_K) -> DataFrame:
    cents = S.smallest_id_centroids(st.scaled, features, k)
    return S.assign_segments(st.scaled, features, cents)


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    """Nearest of the twelve smallest-id baseline vectors, for every row of every period."""
    st = shared_study(spark, root)
    return _fixed_labels(st)


def baseline_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Scaled rows of persons present in period 0."""
    st = shared_study(spark, root)
    return for_report(S.baseline_cohort(st.scaled).select("period", UID, "Recency"))


def adjusted_rand_index(spark: SparkSession, root: str) -> DataFrame:
    """Agreement between period-0 and period-p fixed-centroid labels, per period."""
    st = shared_study(spark, root)
    labels = _fixed_labels(st)
    base = labels.where(F.col("period") == 0).select(UID, "segment")
    return for_report(S.adjusted_rand_index(base, labels, ["period"]))


def segment_stability(spark: SparkSession, root: str) -> DataFrame:
    """Frozen-model stability for the twelve features and k 12; model and table saved."""
    st = shared_study(spark, root)
    base = out_dir(spark, root, "segment_stability")
    stab, fit = S.segment_stability(st.scaled, FEATURES_12, 12)
    save_table(fit.table(spark), f"{base}/model")
    return for_report(save_table(stab, f"{base}/stability"))


def stability_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Segment stability for the F12/k12, F9/k12 and F7/k9 configurations."""
    st = shared_study(spark, root)
    return for_report(S.stability_sweep(st.scaled))


def segment_stability_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Stability of the three configurations with smallest-id centroids (reproducible)."""
    st = shared_study(spark, root)
    return for_report(S.segment_stability_fixed(st.scaled))


def retrain_horizon(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """First period whose fixed-centroid agreement is below ``threshold``, per configuration."""
    st = shared_study(spark, root)
    return for_report(S.retrain_horizon(S.segment_stability_fixed(st.scaled), threshold))


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Size, share and unscaled feature means of each fixed-centroid segment per period."""
    st = shared_study(spark, root)
    return for_report(S.segment_profiles(_fixed_labels(st), st.features))


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-cohort persons counted by (period-0 segment, period-p segment)."""
    st = shared_study(spark, root)
    return S.segment_migration(_fixed_labels(st))


def segment_transition_stability(spark: SparkSession, root: str) -> DataFrame:
    """Per later period and fixed-centroid baseline segment, members that stayed in it."""
    st = shared_study(spark, root)
    return for_report(S.segment_retention(_fixed_labels(st)))


def segment_count_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stability and fit cost for k 9 and 12 on the twelve features."""
    st = shared_study(spark, root)
    return for_report(S.segment_count_scan(st.scaled))


def segmentation_study(spark: SparkSession, root: str, resume: bool = True) -> DataFrame:
    """The whole study from source tables, every intermediate saved as a table.

    Saves period and payment snapshots, cleaned extracts, features, scaled
    features, the stability sweep and the scaled drift. With ``resume``, a rerun
    over the same input files reuses every table that was completely written;
    changed inputs start a new study.
    """
    job = f"segmentation_study/{input_version(spark, root)}"
    base = out_dir(spark, root, job)
    st = study_tables(spark, root, job, resume=resume).save_all()
    sweep = saved(spark, f"{base}/stability_sweep", lambda: S.stability_sweep(st.scaled),
                  resume=resume)
    drift = saved(spark, f"{base}/feature_drift", lambda: D.feature_drift(st.scaled),
                  resume=resume)
    return for_report(_with_largest_drift(sweep, drift).select("config", "period", "n", "ari", "max_ks"))


def _with_largest_drift(sweep: DataFrame, drift: DataFrame) -> DataFrame:
    """Add ``max_ks``, the largest drift over the features of the row's configuration; 0 for the baseline."""
    of_config = F.create_map(*[x for name, feats, _ in STUDY_CONFIGS for x in (F.lit(name), F.lit(list(feats)))])
    largest = (drift.withColumn("config", F.explode(F.map_keys(of_config)))
               .where(F.array_contains(of_config[F.col("config")], F.col("feature")))
               .groupBy("config", "period").agg(F.max("ks_statistic").alias("max_ks")))
    return sweep.join(largest, ["config", "period"], "left").withColumn("max_ks", F.coalesce("max_ks", F.lit(0.0)))


def extract_files_study(spark: SparkSession, root: str) -> DataFrame:
    """The stability and drift study from per-period extract files alone, with labelled periods.

    Writes the customer and payment files, reads them back strictly, and saves
    stability by configuration and drift by feature, both with period labels.
    """
    base = out_dir(spark, root, "extract_files_study")
    customers, payments = write_extract_files(spark, root, f"{base}/files")
    clean = save_table(clean_customer_extract(customers, payments), f"{base}/clean", ["period"])
    scaled = save_table(X.standardize(X.prepare_features(clean)), f"{base}/scaled_features", ["period"])
    periods = [r[0] for r in scaled.select("period").distinct().collect()]
    labels = F.broadcast(spark.createDataFrame([(p, step_label(p)) for p in periods], "period int, label string"))
    drift = save_table(D.feature_drift(scaled).join(labels, "period"), f"{base}/feature_drift")
    sweep = save_table(S.stability_sweep(scaled).join(labels, "period"), f"{base}/stability")
    return for_report(_with_largest_drift(sweep, drift).select("config", "k", "period", "label", "n", "ari", "max_ks"))


def period_snapshot_append(spark: SparkSession, root: str) -> DataFrame:
    """Add period 14 to saved snapshots and features of periods 0-13, without touching them.

    The saved state is built first from the calendar's periods 0 to 13; the job
    then computes period 14 alone and overwrites only that partition, so a
    rerun leaves one copy of it.
    """
    from cohortlens.operators.periods import expanding_calendar
    from cohortlens.plans.maintenance import append_period

    base = out_dir(spark, root, "period_snapshot_append")
    cal = expanding_calendar(spark)
    study_tables(spark, root, "period_snapshot_append", calendar=cal.where(F.col("period") <= 13)).save_all()
    append_period(spark, root, f"{out_dir(spark, root, 'period_snapshot_append')}",
                  cal.where(F.col("period") == 14))
    feats = spark.read.parquet(f"{base}/features")
    return for_report(feats.select("period", UID, "Recency", "Frequency", "AvgBasket",
                                   "DeliveryDelay"))
