"""Tests that model training uses every example without creating excess Spark tasks."""

from unittest import mock

from pyspark.sql.functions import col

from tests.support import frame
from tillwatch.scoring import features
from tillwatch.scoring.models import ModelStore
from tillwatch.scoring.profiles import latest_profiles, with_profile
from tillwatch.sources import schemas


def test_training_does_not_inherit_upstream_partition_count(
    spark, tmp_path, hourly_silver
):
    parallelism = spark.sparkContext.defaultParallelism
    estimator = mock.Mock()
    profiles_df = latest_profiles(frame(spark, [], schemas.INPUTS["merchant_feed"]))
    labelled_df = hourly_silver.withColumn(
        "is_fraudulent", col("transaction_id") == "t1"
    )
    repartitioned_df = with_profile(labelled_df, profiles_df).repartition(
        4 * parallelism
    )
    ModelStore(spark, str(tmp_path)).train(
        repartitioned_df, features.LIVE_FEATURES, estimator
    )
    (training_df,) = estimator.fit.call_args.args
    assert (training_df.rdd.getNumPartitions(), training_df.count()) == (
        parallelism,
        720,
    )
