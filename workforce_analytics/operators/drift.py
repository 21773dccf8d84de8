"""Population stability index (PSI) of each attrition feature, month by month.

Decile cut points come from a reference month (an approximate-percentile sketch per feature,
a few numbers in all).  Every month's values are binned against them, plus one bin for missing
values, and ``PSI = sum((p - q) * ln(p / q))`` over bins, with shares floored at 0.0001 so an
empty bin does not divide by zero.  Values are binned within their row, and one aggregate per month
counts the bins of all features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.functions.expressions import month_start
from workforce_analytics.operators.scores import ATTRITION_FEATURES
from workforce_analytics.sources.workspace import ensure_checkpoint_dir

MISSING_BIN = -1
SHARE_FLOOR = 1e-4


def feature_drift_psi(
    df: DataFrame,
    binding: ColumnBinding = GOLD_BINDING,
    features: Sequence[str] = ATTRITION_FEATURES,
    reference_month: str | None = None,
    bins: int = 10,
) -> DataFrame:
    """One row per (month, feature): rows, missing share and PSI against the reference month
    (by default the earliest month)."""
    date = quoted(binding("event_date"))
    names = [binding(f) for f in features]
    wide = df.where(date.isNotNull()).select(month_start(date).alias("month"), *[F.nanvl(numeric(df, n), F.lit(None)).alias(n) for n in names])
    if reference_month is None:
        ref_month = wide.agg(F.min("month")).scalar()
    else:
        ref_month = F.trunc(F.lit(reference_month).cast("date"), "month")
    probs = [i / bins for i in range(1, bins)]
    reference = wide.where(F.col("month") == ref_month)
    cuts = reference.agg(F.array(*[F.percentile_approx(quoted(n), probs, 10_000) for n in names])).scalar()

    def place(i: int, name: str) -> Column:
        cut = F.get(cuts, F.lit(i))
        below = F.lit(0)
        for k in range(bins - 1):
            below = below + F.when(F.get(cut, F.lit(k)) < quoted(name), 1).otherwise(0)
        return F.when(quoted(name).isNull(), F.lit(MISSING_BIN)).otherwise(below).alias(f"_b{i}")

    binned = wide.select("month", *[place(i, n) for i, n in enumerate(names)])
    per_month = binned.groupBy("month").agg(
        *[F.count_if(F.col(f"_b{i}") == b).alias(f"_n{i}_{b + 1}") for i in range(len(names)) for b in range(MISSING_BIN, bins)]
    )
    cells = [
        F.struct(F.lit(n).alias("feature"), F.lit(b).alias("bin"), F.col(f"_n{i}_{b + 1}").alias("n"))
        for i, n in enumerate(names)
        for b in range(MISSING_BIN, bins)
    ]
    # One row per (month, feature, bin): checkpointed so every later step reads this small
    # table instead of scanning the snapshot again.
    ensure_checkpoint_dir(df.sparkSession)
    counts = per_month.select("month", F.inline(F.array(*cells))).where("n > 0").checkpoint(eager=True)
    if reference_month is None:
        ref_month = counts.agg(F.min("month")).scalar()
    share = counts.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("month", "feature")))
    ref_share = share.where(F.col("month") == ref_month).select("feature", "bin", F.col("p").alias("q"))
    all_bins = F.sequence(F.lit(MISSING_BIN), F.lit(bins - 1))
    grid = share.select("month", "feature").distinct().withColumn("bin", F.explode(all_bins))
    full = grid.join(share.select("month", "feature", "bin", "p"), ["month", "feature", "bin"], "left").join(
        ref_share, ["feature", "bin"], "left"
    )
    p = F.greatest(F.coalesce("p", F.lit(0.0)), F.lit(SHARE_FLOOR))
    q = F.greatest(F.coalesce("q", F.lit(0.0)), F.lit(SHARE_FLOOR))
    terms = full.withColumn("term", (p - q) * F.log(p / q))
    sizes = counts.groupBy("month", "feature").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("bin") == MISSING_BIN, F.col("n")).otherwise(0)).alias("_missing")
    )
    psi = terms.groupBy("month", "feature").agg(F.sum("term").alias("psi"))
    return psi.join(sizes, ["month", "feature"], "inner").select(
        "month",
        "feature",
        "rows",
        (F.col("_missing") / F.col("rows")).alias("missing_share"),
        "psi",
        F.when(F.col("psi") >= 0.25, "major").when(F.col("psi") >= 0.1, "moderate").otherwise("stable").alias("drift"),
    )
