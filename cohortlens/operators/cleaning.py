"""Payment merging and cleaning rules for customer extracts.

Rules run in a fixed order, and the order matters: deduplication comes first,
then the consistency checks, the category repair and the completeness rule.
Every function takes ``keys`` (``["period"]`` for period snapshots, ``[]`` for a
single extract); each rule works within its key group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UID = "customer_unique_id"
# The four payment types that get a share column, in output order.
SHARE_TYPES = ("boleto", "credit_card", "debit_card", "voucher")
LOOKALIKE_COLUMNS = ("FirstOrderDate", "TotalSpent", "customer_city")
RULES = ("dedup_customers", "dedup_lookalikes", "check_payment_shares",
         "check_payment_balance", "check_review_counts", "drop_incomplete")


def payment_totals(pay: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per person: payment value and installments summed over every payment type."""
    return pay.groupBy(*keys, UID).agg(
        F.sum("TotalPaymentValue").cast("decimal(28,2)").alias("TotalPaymentValue"),
        F.sum("TotalInstallments").cast("long").alias("TotalInstallments"))


def _by_type(ptype: str) -> Column:
    return F.sum(F.when(F.col("payment_type") == F.lit(ptype), F.col("TotalPaymentValue")))


def payment_pivot(pay: DataFrame, types: Sequence[str] = SHARE_TYPES,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Per person: value paid with each of ``types`` as a column, 0 where absent.

    Written as conditional sums, one pass with map-side partial aggregation;
    a type missing from the whole input still gets its column of zeros.
    """
    return pay.groupBy(*keys, UID).agg(*[
        F.coalesce(_by_type(t), F.lit(0)).cast("decimal(28,2)").alias(t) for t in types])


def payment_shares(pay: DataFrame, types: Sequence[str] = SHARE_TYPES,
                   keys: Sequence[str] = ()) -> DataFrame:
    """Per person: percent of the total paid with each type, plus both totals.

    The denominator covers every type, including those without a share column,
    so a person who paid partly another way has shares summing below 100. A zero
    total gives null shares.
    """
    total = F.sum("TotalPaymentValue")
    agg = pay.groupBy(*keys, UID).agg(
        *[F.coalesce(_by_type(t), F.lit(0)).alias(f"_{t}") for t in types],
        total.alias("_total"),
        F.sum("TotalInstallments").alias("_inst"))
    return agg.select(
        *keys, UID,
        *[F.try_divide(F.lit(100.0) * F.col(f"_{t}").cast("double"),
                       F.col("_total").cast("double")).alias(f"{t}_pct") for t in types],
        F.col("_total").cast("decimal(28,2)").alias("TotalPaymentValue"),
        F.col("_inst").cast("long").alias("TotalInstallments"))


def attach_payments(cust: DataFrame, pay: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the four shares and both payment totals; persons without payments get nulls."""
    return cust.join(payment_shares(pay, keys=keys), [*keys, UID], "left")


def dedup_customers(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per person (within ``keys``).

    Copies collapse map-side by aggregation, so a person repeated many times
    never lands in one task as a whole. Among differing rows of one person the
    smallest row (column by column) is kept, which makes the result independent
    of input order.
    """
    rest = [c for c in df.columns if c not in (*keys, UID)]
    return (df.groupBy(*keys, UID).agg(F.min(F.struct(*rest)).alias("_r"))
            .select(*keys, UID, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def dedup_lookalikes(df: DataFrame, keys: Sequence[str] = (),
                     columns: Sequence[str] = LOOKALIKE_COLUMNS) -> DataFrame:
    """One row per group of equal ``columns`` (nulls equal), the one with the smallest id."""
    rest = [c for c in df.columns if c not in (*keys, *columns, UID)]
    return (df.groupBy(*keys, *columns).agg(F.min(F.struct(UID, *rest)).alias("_r"))
            .select(*keys, *columns, F.col(f"_r.{UID}").alias(UID),
                    *[F.col(f"_r.{c}").alias(c) for c in rest])
            .select(*df.columns))


def share_total() -> Column:
    return sum((F.col(f"{t}_pct") for t in SHARE_TYPES), F.lit(0.0))


def passes_payment_shares(tol: float = 0.1) -> Column:
    return F.coalesce(F.abs(share_total() - F.lit(100.0)) <= F.lit(tol), F.lit(False))


def payment_difference() -> Column:
    return F.abs(F.col("TotalPaymentValue") - F.col("TotalSpent") - F.col("TotalFreight"))


def passes_payment_balance(tol: float = 0.1) -> Column:
    limit = F.lit(str(tol)).cast("decimal(10,4)") * F.col("TotalPaymentValue")
    return F.coalesce(payment_difference() <= limit, F.lit(False))


def passes_review_range(lo: float = 0, hi: float = 5) -> Column:
    score = F.col("AverageReviewScore")
    return F.coalesce(score.isNull() | score.between(F.lit(lo), F.lit(hi)), F.lit(False))


def passes_comment_counts() -> Column:
    reviews = F.col("NumberOfReviews")
    return F.coalesce((F.col("NumberOfComments") <= reviews)
                      & (F.col("NumberOfCommentTitles") <= reviews), F.lit(False))


def passes_complete(cols: Sequence[str] = ("AvgWeight",)) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_payment_shares(df: DataFrame, tol: float = 0.1) -> DataFrame:
    """Keep rows whose four shares sum to 100 within ``tol`` percentage points."""
    return df.where(passes_payment_shares(tol))


def check_payment_balance(df: DataFrame, tol: float = 0.1) -> DataFrame:
    """Add ``payment_difference`` and keep it at most ``tol`` times the amount paid (exact cents)."""
    return (df.withColumn("payment_difference", payment_difference().cast("decimal(28,2)"))
            .where(passes_payment_balance(tol)))


def check_review_range(df: DataFrame, lo: float = 0, hi: float = 5) -> DataFrame:
    """Keep a mean score that is null or within [lo, hi]."""
    return df.where(passes_review_range(lo, hi))


def check_comment_counts(df: DataFrame) -> DataFrame:
    """Keep titles and messages not above reviews; a null count fails (drops unreviewed persons)."""
    return df.where(passes_comment_counts())


def check_review_counts(df: DataFrame, lo: float = 0, hi: float = 5) -> DataFrame:
    return check_comment_counts(check_review_range(df, lo, hi))


def repair_category_count(df: DataFrame) -> DataFrame:
    """Set a category count of 0 to 1 and drop the payment total."""
    out = df.withColumn(
        "DifferentCategories",
        F.when(F.col("DifferentCategories") == 0, F.lit(1).cast("long"))
        .otherwise(F.col("DifferentCategories")))
    return out.drop("TotalPaymentValue")


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("AvgWeight",)) -> DataFrame:
    """Drop rows missing any of ``cols``; nothing is imputed."""
    return df.dropna(subset=list(cols))


@dataclass
class CleaningResult:
    """``clean`` holds the surviving rows, ``quarantine`` dropped rows with the first rule they
    failed (``dropped`` counts the removed copies), ``audit`` rows in and out per key group and rule."""

    clean: DataFrame
    quarantine: DataFrame
    audit: DataFrame


def _failed_rule(lookalike: Column, share_tol: float = 0.1, balance_tol: float = 0.1,
                 complete_cols: Sequence[str] = ("AvgWeight",)) -> Column:
    """The first rule after the merging of copies that a row fails, null if none."""
    return (
        F.when(lookalike, F.lit("dedup_lookalikes"))
        .when(~passes_payment_shares(share_tol), F.lit("check_payment_shares"))
        .when(~passes_payment_balance(balance_tol), F.lit("check_payment_balance"))
        .when(~(passes_review_range() & passes_comment_counts()), F.lit("check_review_counts"))
        .when(~passes_complete(complete_cols), F.lit("drop_incomplete"))
    )


def tag_rows(cust: DataFrame, pay: DataFrame, keys: Sequence[str] = ("period",),
             share_tol: float = 0.1, balance_tol: float = 0.1,
             complete_cols: Sequence[str] = ("AvgWeight",)) -> DataFrame:
    """Merge payments and judge every person once, in the order of the rules.

    Adds ``copies``, the further rows of the person that were merged away,
    ``rule``, the first later rule the person fails (null if none), and ``outcome``,
    ``clean`` or ``quarantine``.
    Save the result once: :func:`split_tagged` reads everything else from it.
    """
    keys = list(keys)
    attached = attach_payments(cust, pay, keys)
    cols = attached.columns
    persons = attached.groupBy(*keys, UID).agg(
        F.min(F.struct(*[c for c in cols if c not in (*keys, UID)])).alias("_r"),
        (F.count(F.lit(1)) - 1).alias("copies")).select(*keys, UID, "_r.*", "copies").select(*cols, "copies")
    first = persons.groupBy(*keys, *LOOKALIKE_COLUMNS).agg(F.min(UID).alias(UID)).select(
        *keys, UID, F.lit(True).alias("_first"))
    rule = _failed_rule(F.col("_first").isNull(), share_tol, balance_tol, complete_cols)
    return (persons.join(first, [*keys, UID], "left").withColumn("rule", rule)
            .withColumn("outcome", F.when(F.col("rule").isNull(), "clean").otherwise("quarantine"))
            .select(*cols, "copies", "rule", "outcome"))


def _later_lookalikes(spans: DataFrame) -> DataFrame:
    """Per person, the periods in which someone with a smaller id has the same lookalike columns, as ``_later``.

    Only rows whose columns occur with several persons are compared period by period.
    """
    def joined(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
        renamed = others.withColumnsRenamed({c: f"_other_{c}" for c in columns})
        return rows.join(renamed, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns]), how)

    rows = spans.select("periods", UID, *LOOKALIKE_COLUMNS)
    shared = rows.groupBy(*LOOKALIKE_COLUMNS).agg(F.min(UID).alias("_lo"), F.max(UID).alias("_hi")).where("_lo < _hi")
    rivals = joined(rows, shared, LOOKALIKE_COLUMNS, "left_semi").select(F.explode("periods").alias("period"), UID, *LOOKALIKE_COLUMNS)
    columns = ["period", *LOOKALIKE_COLUMNS]
    first = rivals.groupBy(*columns).agg(F.min(UID).alias("_first"))
    later = joined(rivals, first, columns, "inner").where(F.col(UID) > F.col("_first"))
    return later.groupBy(UID).agg(F.collect_set("period").alias("_later"))


def tag_spans(cust: DataFrame, pay: DataFrame) -> DataFrame:
    """:func:`tag_rows` for extracts whose rows hold for all their ``periods``, one row per person and period.

    Both extracts come from the same orders and calendar, so a person's payments are the same in
    all periods of a customer row. Only lookalikes differ from period to period. Save ``cust`` first, as it is read several times.
    """
    paid = payment_shares(pay, keys=["periods"]).withColumnsRenamed({"periods": "_paid", UID: "_payer"})
    attached = cust.join(paid, (F.col(UID) == F.col("_payer")) & F.array_contains("_paid", F.get("periods", F.lit(0))), "left").drop("_paid", "_payer")
    columns = [c for c in attached.columns if c != "periods"]
    later = F.coalesce(F.array_intersect("periods", "_later"), F.array().cast("array<int>"))
    parts = F.array(F.struct(F.array_except("periods", later).alias("periods"), F.lit(False).alias("_lookalike")),
                    F.struct(later.alias("periods"), F.lit(True).alias("_lookalike")))
    rows = attached.join(_later_lookalikes(cust), UID, "left").select(*columns, F.inline(F.filter(parts, lambda p: F.size(p["periods"]) > 0)))
    return (rows.withColumn("copies", F.lit(0).cast("long"))
            .withColumn("rule", _failed_rule(F.col("_lookalike") | F.col(UID).isNull()))
            .withColumn("outcome", F.when(F.col("rule").isNull(), "clean").otherwise("quarantine"))
            .select("periods", *columns, "copies", "rule", "outcome"))


def split_tagged(tagged: DataFrame, keys: Sequence[str] = ("period",)) -> CleaningResult:
    """Clean rows, quarantine and audit from the rows of :func:`tag_rows`."""
    keys = list(keys)
    columns = [c for c in tagged.columns if c not in (*keys, UID, "copies", "rule", "outcome")]
    clean = repair_category_count(tagged.where(F.col("outcome") == "clean").drop("copies", "rule", "outcome"))
    failures = F.filter(F.array(
        F.struct(F.lit(RULES[0]).alias("rule"), F.col("copies").alias("dropped")),
        F.struct("rule", F.lit(1).cast("long").alias("dropped"))),
        lambda f: f["rule"].isNotNull() & (f["dropped"] > 0))
    quarantine = tagged.select(*keys, UID, F.inline(failures), *columns)

    persons = F.count(F.lit(1))
    dropped = [F.sum("copies"), *(F.count_if(F.col("rule") == r) for r in RULES[1:])]
    counts = tagged.groupBy(*keys).agg((persons + dropped[0]).alias("n0"), *[
        d.alias(f"d{i}") for i, d in enumerate(dropped)])
    left = ["n0"]
    for i in range(len(RULES)):
        left.append(f"{left[-1]} - d{i}")
    pairs = ", ".join(f"'{r}', {left[i]}, {left[i + 1]}" for i, r in enumerate(RULES))
    audit = counts.select(*keys, F.expr(f"stack({len(RULES)}, {pairs}) as (rule, rows_in, rows_out)"))
    return CleaningResult(clean, quarantine, audit)


def clean_customer_extract(cust: DataFrame, pay: DataFrame,
                           keys: Sequence[str] = ("period",)) -> DataFrame:
    """Merge payments and apply every cleaning rule in order."""
    return split_tagged(tag_rows(cust, pay, keys), keys).clean
