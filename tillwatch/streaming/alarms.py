"""Evaluate alarm rules on monitoring metrics to determine when alarms are raised and cleared."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    row_number,
    timestamp_micros,
    when,
)

from tillwatch.functions.choices import map_lookup
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import MINUTE, period_number
from tillwatch.operators.joins import lookup
from tillwatch.operators.quantiles import clamp_around_quantile
from tillwatch.sources.table import Table


class AlarmRule(NamedTuple):
    """Triggers when the statistic exceeds the threshold for ``periods`` consecutive periods."""

    statistic: Literal["sum", "maximum", "p95"]
    threshold: float
    periods: int
    period_minutes: int = 5


# The platform's alarm rules, keyed by metric name.
ALARM_RULES = {
    "errors": AlarmRule("sum", 10, 2),
    "duration_ms": AlarmRule("p95", 1000, 3),
    "iterator_age_ms": AlarmRule("maximum", 300_000, 2),
    "write_throttles": AlarmRule("sum", 5, 3),
    "read_throttles": AlarmRule("sum", 5, 2),
    "dead_letter_depth": AlarmRule("maximum", 100, 1),
    "failed_tasks": AlarmRule("sum", 0, 1, period_minutes=60),
}

_SERIES_KEY = ["deployment", "metric_name"]


def alarms(
    metrics_df: DataFrame, rules: Mapping[str, AlarmRule] = ALARM_RULES
) -> DataFrame:
    """Return one row per run of consecutive breaching periods long enough to trigger its rule.

    Periods without values do not breach. Runs are found with gaps and islands: the period number
    minus its rank among breaches is constant within a run, so missing periods need no filling.
    """
    required_periods = _get_rule_setting(rules, "periods")
    return (
        _with_run_id(
            _compute_period_statistics(_with_period(metrics_df, rules), rules).filter(
                _is_breach(rules)
            )
        )
        .groupBy(*_SERIES_KEY, "run")
        .agg(
            _get_period_start(F.min("period") + required_periods, rules).alias(
                "raised_at"
            ),
            _get_period_start(F.max("period") + 2, rules).alias("cleared_at"),
            count("*").alias("breaching_periods"),
            F.max("statistic").alias("peak_value"),
        )
        .filter(col("breaching_periods") >= required_periods)
        .drop("run")
    )


def store_alarms(
    metrics_df: DataFrame, path: str, rules: Mapping[str, AlarmRule] = ALARM_RULES
) -> Table:
    """Overwrite the ``alarms`` table, since late-arriving data may extend or merge earlier alarms."""
    table = Table(metrics_df.sparkSession, path)
    table.overwrite(alarms(metrics_df, rules))
    return table


def compute_alarm_states(
    metrics_df: DataFrame, rules: Mapping[str, AlarmRule] = ALARM_RULES
) -> DataFrame:
    """Return the statistic, breach flag and alarm state for each period that has data points.

    The statistic is null if no data point has a value. A period is in alarm if the number of
    consecutive breaches ending at that period is enough to trigger its rule.
    """
    join_keys = [*_SERIES_KEY, "period"]
    monitored_df = _with_period(metrics_df, rules).filter(
        col("metric_name").isin(list(rules))
    )
    periods_df = lookup(
        monitored_df.select(join_keys).distinct(),
        _compute_period_statistics(monitored_df, rules),
        join_keys,
    )
    evaluated_df = periods_df.withColumn(
        "breaching", _is_breach(rules).eqNullSafe(True)
    )
    run_length = row_number().over(
        Window.partitionBy(*_SERIES_KEY, "breaching", "run").orderBy("period")
    )
    return _with_run_id(evaluated_df, "breaching").select(
        *_SERIES_KEY,
        _get_period_start(col("period"), rules).alias("window_start"),
        col("statistic").alias("metric_value"),
        "breaching",
        (col("breaching") & (run_length >= _get_rule_setting(rules, "periods"))).alias(
            "in_alarm"
        ),
    )


def _get_rule_setting(rules: Mapping[str, AlarmRule], name: str) -> Column:
    setting_by_metric = {metric: getattr(rule, name) for metric, rule in rules.items()}
    return map_lookup(col("metric_name"), setting_by_metric)


def _is_breach(rules: Mapping[str, AlarmRule]) -> Column:
    return col("statistic") > _get_rule_setting(rules, "threshold")


def _with_period(metrics_df: DataFrame, rules: Mapping[str, AlarmRule]) -> DataFrame:
    minute = period_number("metric_ts", MINUTE)
    return metrics_df.withColumn(
        "period", floor(minute / _get_rule_setting(rules, "period_minutes"))
    )


def _get_period_start(period: Column, rules: Mapping[str, AlarmRule]) -> Column:
    return timestamp_micros(
        period * _get_rule_setting(rules, "period_minutes") * MINUTE
    )


def _with_run_id(periods_df: DataFrame, *extra_keys: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_SERIES_KEY, *extra_keys).orderBy("period")
    )
    return periods_df.withColumn("run", col("period") - rank)


def _compute_period_statistics(
    metrics_df: DataFrame, rules: Mapping[str, AlarmRule]
) -> DataFrame:
    """Compute the rule's statistic for each series and period that has finite values."""
    keys = [*_SERIES_KEY, "period"]
    metrics_df = metrics_df.filter(finite_or_null("metric_value").isNotNull())

    def uses_statistic(*statistics: str) -> Column:
        metric_names = [
            metric for metric, rule in rules.items() if rule.statistic in statistics
        ]
        return col("metric_name").isin(metric_names)

    def aggregate_by_period(df: DataFrame, statistic: Column) -> DataFrame:
        return df.groupBy(*keys).agg(statistic.alias("statistic"))

    sum_or_max = when(uses_statistic("sum"), F.sum("metric_value")).otherwise(
        F.max("metric_value")
    )
    clamped_df = clamp_around_quantile(
        metrics_df.filter(uses_statistic("p95")), keys, "metric_value", 0.95, "near"
    )
    return aggregate_by_period(
        metrics_df.filter(uses_statistic("sum", "maximum")), sum_or_max
    ).union(
        aggregate_by_period(
            clamped_df, expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY near)")
        )
    )
