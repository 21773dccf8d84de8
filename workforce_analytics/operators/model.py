"""A learned classifier of leaving within 90 days, trained with Spark MLlib.

Rows are the latest-loaded snapshot of each real employee and date, labelled by whether a
separation follows within 90 days.  Inputs are the snapshot row's own measures only (never the
label or the separations).  Missing values are imputed with training medians, and a logistic
regression is fitted with MLlib's distributed optimiser; both steps scale with the rows and keep
only a small model on the driver.  Tuning uses time-ordered folds over snapshot months, so a
model is always validated on months after the ones it learned from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import GOLD_BINDING, ColumnBinding, numeric, quoted
from workforce_analytics.operators.latest import current_snapshots
from workforce_analytics.operators.regressions import Regression, Setting, fit_together
from workforce_analytics.operators.retention import labelled_snapshots
from workforce_analytics.sources.sinks import stage

LABEL = "left_90d"
HORIZON_DAYS = 90

# Measures of the snapshot row used as model inputs (logical roles).
MODEL_INPUTS = (
    "tenure_months",
    "salary_change_pct",
    "promotion_count_12m",
    "performance_rating",
    "manager_changes_12m",
    "internal_moves_12m",
    "absence_days_90d",
    "engagement_score",
    "headcount",
    "diversity_ratio",
    "compensation_amount",
    "top_performer_flag",
    "critical_role_flag",
    "leadership_pipeline_flag",
)


def model_features(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> DataFrame:
    """Add numeric model inputs ``x_*`` (NaN as NULL), missing-value indicators and the pay grade number."""
    cols = []
    for role in MODEL_INPUTS:
        value = numeric(df, binding(role))
        cols.append(F.when(F.isnan(value), F.lit(None)).otherwise(value).alias(f"x_{role}"))
        if role in ("engagement_score", "performance_rating", "compensation_amount"):
            cols.append(value.isNull().cast("double").alias(f"m_{role}"))
    grade = F.regexp_extract(quoted(binding("pay_band")).cast("string"), r"(\d+)", 1)
    cols.append(grade.try_cast("double").alias("x_pay_grade"))
    return df.select("*", *cols)


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("x_") or c.startswith("m_")]


def preparation(inputs: Sequence[str]) -> Pipeline:
    """Fills gaps with medians and collects the inputs in one vector."""
    imputed = [f"{c}_imputed" for c in inputs]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(inputs), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        ]
    )


def classifier(reg_param: float = 0.01, elastic_net: float = 0.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param, elasticNetParam=elastic_net, standardization=True
    )


def training_rows(
    df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING, until: dt.date | str | Column | None = None
) -> DataFrame:
    """Labelled model rows up to ``until``: ids, date, label and inputs.

    They are written once to the shared folder: every fit and evaluation iterates over them, and the
    labels come from windows and joins not worth recomputing.  Each file is in order of date, so that a reader of
    a few months skips the rest.
    """
    rows = model_features(labelled_snapshots(df, separations, HORIZON_DAYS, LABEL, binding, until), binding)
    keys = [quoted(binding(role)) for role in ("record_id", "employee_id", "event_date")]
    rows = rows.select(*keys, LABEL, F.col(LABEL).cast("double").alias("label"), *feature_names(rows))
    return stage(rows.sortWithinPartitions(quoted(binding("event_date"))), "training-rows")


def fit(rows: DataFrame, reg_param: float = 0.01, elastic_net: float = 0.0) -> PipelineModel:
    return Pipeline(stages=[preparation(feature_names(rows)), classifier(reg_param, elastic_net)]).fit(rows)


def leave_probability(model: Model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``leave_probability`` in [0, 1]."""
    scored = model.transform(rows)
    return scored.withColumn("leave_probability", vector_to_array("probability")[1])


def auc(scored: DataFrame, score: str = "leave_probability") -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score, metricName="areaUnderROC", numBins=0).evaluate(scored)


def _between(date: str, start: dt.date | str | None, end: dt.date | str) -> Column:
    up_to = F.col(date) <= F.lit(str(end)).cast("date")
    return up_to if start is None else up_to & (F.col(date) >= F.lit(str(start)).cast("date"))


def evaluation_windows(df: DataFrame, binding: ColumnBinding = GOLD_BINDING) -> tuple[dt.date, dt.date, dt.date]:
    """Default (train_until, test_from, test_until) from the latest snapshot month M.

    The test year ends three months before M, so every 90-day label in it is observable; the
    training data ends three months before the test year starts, so no training label reaches
    into the test period.
    """
    latest = F.trunc(F.max(quoted(binding("event_date"))), "month")
    return tuple(
        df.agg(F.last_day(F.add_months(latest, -18)), F.add_months(latest, -14), F.last_day(F.add_months(latest, -3))).first()
    )


def train_and_test(
    df: DataFrame,
    separations: DataFrame,
    train_until: dt.date | str | None = None,
    test_from: dt.date | str | None = None,
    test_until: dt.date | str | None = None,
    binding: ColumnBinding = GOLD_BINDING,
    reg_param: float = 0.01,
    elastic_net: float = 0.0,
) -> DataFrame:
    """Train on snapshots up to ``train_until`` and score the test period.

    Windows left out default to :func:`evaluation_windows`.  One row per test row: record id,
    employee, date, the observed label and the probability.
    """
    if None in (train_until, test_from, test_until):
        defaults = evaluation_windows(df, binding)
        train_until, test_from, test_until = (given or own for given, own in zip((train_until, test_from, test_until), defaults, strict=True))
    date = binding("event_date")
    rows = training_rows(df, separations, binding, max(str(train_until), str(test_until)))
    model = fit(rows.where(_between(date, None, train_until)), reg_param, elastic_net)
    test = leave_probability(model, rows.where(_between(date, test_from, test_until)))
    return test.select(
        quoted(binding("record_id")), quoted(binding("employee_id")), quoted(date), F.col(LABEL).cast("int").alias(LABEL), "leave_probability"
    )


def score_current(
    df: DataFrame, separations: DataFrame, binding: ColumnBinding = GOLD_BINDING, reg_param: float = 0.01
) -> DataFrame:
    """Train on every snapshot whose 90-day outcome is observable, then score current employees."""
    date = binding("event_date")
    observable = F.date_sub(df.agg(F.max(quoted(date))).scalar(), HORIZON_DAYS)
    model = fit(training_rows(df, separations, binding, observable), reg_param)
    current = model_features(current_snapshots(df, binding), binding)
    scored = leave_probability(model, current)
    return scored.select(quoted(binding("employee_id")), quoted(date), quoted(binding("business_unit")), "leave_probability")


def validation_folds(end: dt.date, folds: int, months: int) -> list[tuple[dt.date, dt.date, dt.date]]:
    """For each fold the first month that training must not use, and the first and last validation month.

    The newest fold comes first.  Three months lie between training and validation, so that no training
    label reaches into the validation period.
    """
    def month(offset: int) -> dt.date:
        year, nth = divmod(end.year * 12 + end.month - 1 + offset, 12)
        return dt.date(year, nth + 1, 1)

    lasts = [-i * months for i in range(folds)]
    return [(month(last - months + 1 - 3), month(last - months + 1), month(last)) for last in lasts]


def time_ordered_tuning(
    df: DataFrame,
    separations: DataFrame,
    train_until: dt.date | str | None = None,
    folds: int = 3,
    validation_months: int = 3,
    reg_params: Sequence[float] = (0.001, 0.01, 0.1),
    elastic_nets: Sequence[float] = (0.0, 0.5),
    binding: ColumnBinding = GOLD_BINDING,
) -> DataFrame:
    """Validation AUC of each setting over time-ordered folds of snapshot months up to ``train_until``.

    See :func:`validation_folds`.  The setting with the best mean is marked as ``chosen``.
    """
    train_until = dt.date.fromisoformat(str(train_until or evaluation_windows(df, binding)[0]))
    rows = training_rows(df, separations, binding, train_until)
    date = binding("event_date")
    pairs = [(float(reg), float(enet)) for reg in reg_params for enet in elastic_nets]
    months = validation_folds(train_until, folds, validation_months)
    settings = [Setting(before - dt.timedelta(days=1), *pair) for before, _, _ in months for pair in pairs]
    fitted = iter(fit_together(rows, date, LABEL, feature_names(rows), settings))
    scores: dict[tuple[float, float], list[float]] = {pair: [] for pair in pairs}
    for _, first, last in months:
        valid = rows.where((quoted(date) >= F.lit(first)) & (quoted(date) < F.add_months(F.lit(last), 1)))
        for pair in pairs:
            scores[pair].append(auc(valid.select("label", next(fitted).probability().alias("leave_probability"))))
    means = {pair: sum(found) / len(found) for pair, found in scores.items()}
    best = max(pairs, key=means.get)
    return df.sparkSession.createDataFrame(
        [(*s, folds, means[s], min(scores[s]), max(scores[s]), s == best) for s in pairs],
        "reg_param double, elastic_net double, folds int, mean_auc double, min_auc double, max_auc double, chosen boolean",
    )


def quarterly_refresh(
    df: DataFrame, separations: DataFrame, refresh_dates: Sequence[dt.date], folder: str, binding: ColumnBinding = GOLD_BINDING
) -> DataFrame:
    """Retrain the classifier at each date, and promote the new model only if it ranks recent leavers better.

    A model learns from rows dated up to 270 days before the refresh and is judged on those from 180 to 90 days
    before it, whose labels are known by then and were in no training.  Promoted models are saved under ``folder``, one
    per date; the model in use is loaded from there for every comparison and stays as it is if the new one isn't better.
    """
    spark = df.sparkSession
    date = binding("event_date")
    rows = training_rows(df, separations, binding)
    per_date = rows.groupBy(quoted(date)).agg(F.count("*"), F.sum(LABEL)).collect()
    days = sorted(refresh_dates)
    learnt = {day: day - dt.timedelta(days=270) for day in days}
    counts = {day: sum(n for at, n, _ in per_date if at <= learnt[day]) for day in days}
    taught = [day for day in days if counts[day]]
    models = fit_together(rows, date, LABEL, feature_names(rows), [Setting(learnt[day]) for day in taught]) if taught else []
    fitted = dict(zip(taught, models, strict=True))
    in_use, report = None, []
    for day in days:
        judged_from, judged_to = (day - dt.timedelta(days=n) for n in (180, 90))
        judge = rows.where((quoted(date) > F.lit(judged_from)) & (quoted(date) <= F.lit(judged_to)))
        judged = [(n, left) for at, n, left in per_date if judged_from < at <= judged_to]
        judging_rows, leavers = (sum(numbers) for numbers in zip(*judged, strict=True)) if judged else (0, 0)
        training, model = counts[day], fitted.get(day)
        comparable = 0 < leavers < judging_rows

        def judged_auc(one: Regression, judge: DataFrame = judge) -> float:
            return auc(judge.select("label", one.probability().alias("leave_probability")))

        new_auc = judged_auc(model) if model and comparable else None
        current_auc = judged_auc(Regression.load(spark, in_use)) if in_use and comparable else None
        better = in_use is None or (None not in (new_auc, current_auc) and new_auc > current_auc)
        promoted = model is not None and better
        if promoted:
            in_use = f"{folder}/{day.isoformat()}"
            model.save(spark, in_use)
        report.append((day, training, judging_rows, leavers, current_auc, new_auc, promoted))
    return spark.createDataFrame(
        report,
        "refresh_date date, training_rows long, judging_rows long, leavers long, current_auc double, new_auc double, promoted boolean",
    )
