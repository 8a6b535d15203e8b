"""Policy size forecasts, as an alternative to carrying the latest report forward.

Log size is modeled as a random walk with policy-specific drift. Each policy's drift is
credibility-weighted with the portfolio mean, so a short history has little effect on the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagbook.functions.measures import total
from lagbook.functions.months import local_timestamp_literal, calendar_month_diff
from lagbook.operators.exposure import complete_reports
from lagbook.sources.workspace import materialize

# Monthly changes in log size above this are treated as filing errors or one-offs, not growth.
_JUMP_THRESHOLD = 0.1
# Lookback window for checking whether the latest size is an outlier.
_RECENT_MONTHS = 5


def policy_sizes(reports: DataFrame) -> DataFrame:
    """Return each policy's monthly ``size``.

    Uses the largest complete report to avoid double-counting resubmissions.
    """
    valid_reports = complete_reports(reports).filter(
        F.col("policy_id").isNotNull() & (F.col("enrollment") > 0)
    )
    by_month = valid_reports.groupBy(
        "policy_id", F.col("report_date").alias("calendar_month")
    )
    return by_month.agg(F.max("enrollment").alias("size"))


def forecast_sizes(sizes: DataFrame, origin: date, horizon: int = 6) -> DataFrame:
    """Forecast :func:`policy_sizes` for ``horizon`` months after ``origin`` using data up to it.

    Each row has the ``flat`` projection and the ``actual`` and ``predicted`` sizes.
    """
    lead = F.col("lead")
    sizes = sizes.withColumn(
        "lead", calendar_month_diff(local_timestamp_literal(origin), "calendar_month")
    )
    histories = materialize(
        _summarize_size_history(sizes.filter(lead <= 0)), "growth-histories"
    )
    drift = _credibility_weighted_drift(histories)

    detrended = F.transform(
        "recent", lambda month: month["level"] - drift * month["lead"]
    )
    median_level = F.get(
        F.array_sort(detrended), F.floor(F.size("recent") / 2).cast("int")
    )
    is_outlier = (F.size("recent") >= 3) & (
        F.abs(F.log("flat") - median_level) > _JUMP_THRESHOLD
    )
    initial_states = histories.filter(F.col("flat").isNotNull()).select(
        "policy_id",
        "flat",
        F.when(is_outlier, median_level).otherwise(F.log("flat")).alias("level"),
        drift.alias("drift"),
    )
    future = sizes.filter(lead.between(1, horizon)).join(initial_states, "policy_id")
    return future.select(
        "policy_id",
        "calendar_month",
        "flat",
        F.col("size").alias("actual"),
        F.exp(F.col("level") + F.col("drift") * lead).alias("predicted"),
    )


def _summarize_size_history(history: DataFrame) -> DataFrame:
    """Aggregate each policy's log-size changes (excluding jumps), recent levels and latest size."""
    window = Window.partitionBy("policy_id").orderBy("lead")
    level, lead = F.log("size"), F.col("lead")
    changes = history.withColumns(
        {
            "change": level - F.lag(level).over(window),
            "gap": lead - F.lag(lead).over(window),
        }
    )
    change, gap = F.col("change"), F.col("gap")
    within_threshold = F.abs(change) <= _JUMP_THRESHOLD * gap
    recent = F.when(lead > -_RECENT_MONTHS, F.struct(lead, level.alias("level")))
    return changes.groupBy("policy_id").agg(
        F.count_if(within_threshold).alias("steps"),
        total(F.when(within_threshold, gap)).alias("months"),
        total(F.when(within_threshold, change)).alias("growth"),
        total(F.when(within_threshold, change * change / gap)).alias("squares"),
        F.collect_list(recent).alias("recent"),
        F.max(F.when(lead == 0, F.col("size"))).alias("flat"),
    )


def _credibility_weighted_drift(histories: DataFrame) -> Column:
    """Return a policy's monthly drift, using portfolio-wide Bühlmann-Straub variance estimates."""
    months, growth = F.col("months"), F.col("growth")
    explained = F.sum(growth * growth / months)
    mean = F.sum(growth) / F.sum(months)
    within_var = F.try_divide(F.sum("squares") - explained, F.sum(F.col("steps") - 1))
    between_var = F.try_divide(
        explained - mean * F.sum(growth) - (F.count("*") - 1) * within_var,
        F.sum(months) - F.sum(months * months) / F.sum(months),
    )
    mean, within_var, between_var = (
        histories.filter(months > 0).agg(mean, within_var, between_var).first()
    )
    if not between_var or between_var <= 0:
        return F.lit(mean or 0.0)
    credibility_k = max(within_var / between_var, 1e-6)
    return (growth + credibility_k * mean) / (months + credibility_k)
