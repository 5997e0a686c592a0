"""Metric points reported by the platform's jobs and evaluated by the alarm rules."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from tillwatch.functions.numbers import floor_div
from tillwatch.functions.times import (
    MILLISECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
    utc_date,
    utc_hour,
)
from tillwatch.policy import DRAIN_MINUTES
from tillwatch.sources.schemas import DATE, INT, METRIC_POINT, schema_of
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.records import is_ok

_STORED_POINT_SCHEMA = schema_of(METRIC_POINT, metric_date=DATE, metric_hour=INT)


class MetricPointStore:
    """An hourly partitioned table of one deployment's metric points. Multiple jobs may append."""

    def __init__(self, spark: SparkSession, path: str, deployment: str = "tillwatch"):
        self.table = Table(
            spark, path, _STORED_POINT_SCHEMA, ["metric_date", "metric_hour"]
        ).create()
        self._deployment = deployment

    def report(self, metric: str, value: float) -> None:
        """Record a metric value at the current timestamp."""
        self._append(self._now(metric, value), MicroBatchId(uuid.uuid4().hex, 0))

    def report_batch(
        self, decoded: DataFrame, duration_ms: float, batch_id: MicroBatchId
    ) -> None:
        """Record a scored micro-batch's duration and its health metrics per arrival minute.

        A minute's lag is null if none of its records has a transaction timestamp.
        """
        max_lag = F.max(micros_between("transaction_ts", "arrival_ts"))
        minute_metrics = decoded.groupBy(
            period_start("arrival_ts", MINUTE).alias("metric_ts")
        ).agg(
            count("*").alias("incoming_records"),
            count_if(~is_ok()).alias("errors"),
            floor_div(max_lag, MILLISECOND).alias("iterator_age_ms"),
        )
        points = minute_metrics.unpivot(
            "metric_ts", None, "metric_name", "metric_value"
        )
        points = points.unionByName(
            self._depths(minute_metrics.select("metric_ts", "errors"))
        )
        self._append(
            points.unionByName(self._now("duration_ms", duration_ms)), batch_id
        )

    def report_depth(
        self, queued: DataFrame, metric_ts: Column, batch_id: MicroBatchId
    ) -> None:
        """Record dead-letter queue depth as the count of ``queued`` records per ``metric_ts``."""
        depths = queued.groupBy(metric_ts.alias("metric_ts")).agg(
            count("*").alias("metric_value")
        )
        self._append(
            depths.withColumn("metric_name", lit("dead_letter_depth")), batch_id
        )

    def _depths(self, errors: DataFrame) -> DataFrame:
        """Count dead letters since the last drain, as of the end of each minute a batch affects.

        Depth only increases, so a minute's maximum is correct no matter how often it is reported.
        An out-of-order record also corrects the depths of the following minutes.
        """
        stored = self.table.read(
            self.table.partitions_of(_with_hour_partitions(errors))
        ).filter(
            (col("deployment") == self._deployment) & (col("metric_name") == "errors")
        )
        previous_errors = stored.select("metric_ts", "metric_value", lit(False))
        drain_period = period_number("metric_ts", DRAIN_MINUTES * MINUTE)
        cumulative_window = Window.partitionBy(drain_period).orderBy("metric_ts")
        depths = (
            errors.withColumn("is_new", lit(True))
            .union(previous_errors)
            .select(
                "metric_ts",
                lit("dead_letter_depth").alias("metric_name"),
                F.sum("errors").over(cumulative_window).alias("metric_value"),
                F.max("is_new").over(cumulative_window).alias("affected"),
            )
        )
        return depths.filter("affected").drop("affected").distinct()

    def _now(self, metric: str, value: float) -> DataFrame:
        point_cols = current_timestamp(), lit(metric), lit(float(value))
        point = self.table.spark.range(1, numPartitions=1).select(*point_cols)
        return point.toDF("metric_ts", "metric_name", "metric_value")

    def _append(self, points: DataFrame, batch_id: MicroBatchId) -> None:
        metadata_cols = {
            "deployment": lit(self._deployment),
            "arrival_ts": current_timestamp(),
        }
        self.table.append(
            _with_hour_partitions(points.withColumns(metadata_cols)).to(
                _STORED_POINT_SCHEMA
            ),
            batch_id,
        )


def _with_hour_partitions(points: DataFrame) -> DataFrame:
    partition_cols = {
        "metric_date": utc_date("metric_ts"),
        "metric_hour": utc_hour("metric_ts"),
    }
    return points.withColumns(partition_cols)
