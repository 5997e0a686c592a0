"""Batch scoring, tuning and model training queries that run on a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.dataset import Dataset
from tillwatch.scoring import (
    features,
    feedback,
    models,
    profiles,
    rules,
    thresholds,
    tuning,
)
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.scoring.merchant_history import (
    earliest_fraud_evidence,
    write_point_in_time_fraud_rates,
)
from tillwatch.sources.scratch import new_workspace

# Models are trained on payments before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2024, 6, 1)


def seed_merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merchant syncs into the profile table and return its contents."""
    table = profiles.profile_table(spark, new_workspace(spark, "profiles"))
    profiles.seed_profiles(Dataset(spark, data_dir).read("merchant_feed"), table)
    return table.read().select(profiles.PROFILE_SCHEMA.names)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored payment's score under the live rules, with its four components."""
    data = Dataset(spark, data_dir)
    return rules.explain_scores(data.payments, data.profiles)


def decision_expiry(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Delete expired decisions from the store and return the remaining ones."""
    store = DecisionStore(spark, f"{new_workspace(spark, 'store')}/decisions")
    store.import_items(Dataset(spark, data_dir).read("fraud_decisions"))
    store.expire(now)
    return store.read()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection, false positive and approval rates at every flagging threshold."""
    return thresholds.threshold_sweep(Dataset(spark, data_dir).payments)


def channel_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold per channel that maximises approvals and meets the detection target."""
    return thresholds.find_best_thresholds(Dataset(spark, data_dir).payments)


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which past decisions the current rules would change, and the fraud involved."""
    data = Dataset(spark, data_dir)
    return tuning.backtest(data.payments, data.profiles)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate stored scores to monotonically non-decreasing observed fraud probabilities."""
    return tuning.calibrate_scores(Dataset(spark, data_dir).payments)


def rule_weights_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save tier, channel and amount weights, and return each combination's probability."""
    data = Dataset(spark, data_dir)
    return tuning.refit_weights(
        data.payments, data.profiles, new_workspace(spark, "weights")
    )


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled feature table for all payments."""
    data = Dataset(spark, data_dir)
    path = new_workspace(spark, "features")
    return features.write_feature_table(
        data.payments, data.profiles, data.card_bins, path
    ).read()


def merchant_fraud_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point-in-time merchant fraud rate for each payment."""
    data = Dataset(spark, data_dir)
    evidence = earliest_fraud_evidence(
        data.read("chargeback_feed"), data.read("alert_feed")
    )
    table = write_point_in_time_fraud_rates(
        data.payments, evidence, new_workspace(spark, "features")
    )
    return table.read().drop("transaction_date")


def fraud_model_logistic(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save the logistic regression, and return its holdout predictions."""
    data = Dataset(spark, data_dir)
    return models.retrain_logistic(
        data.payments, data.profiles, _create_model_store(spark), holdout_from
    )


def fraud_model_boosted(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save boosted trees, and return their holdout predictions with the rule score."""
    data = Dataset(spark, data_dir)
    return models.retrain_boosted(
        data.payments,
        data.profiles,
        data.card_bins,
        _create_model_store(spark),
        holdout_from,
    )


def analyst_feedback_retrain(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Retrain on labels corrected by reviews and chargebacks, and promote the model if better."""
    data = Dataset(spark, data_dir)
    return feedback.retrain_with_feedback(
        data.payments,
        data.alerts,
        data.chargebacks,
        data.profiles,
        _create_model_store(spark),
        holdout_from,
    )


def _create_model_store(spark: SparkSession) -> models.ModelStore:
    return models.ModelStore(spark, new_workspace(spark, "models"))
