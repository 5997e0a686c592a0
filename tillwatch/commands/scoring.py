"""Commands that manage scoring profiles, decisions and models."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.scoring import features, feedback, rules
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.scoring.models import (
    ModelStore,
    retrain_boosted,
    retrain_logistic,
    train_live_model,
)
from tillwatch.scoring.profiles import PROFILE_SCHEMA, profile_table, seed_profiles
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files
from tillwatch.warehouse.catalog import Warehouse


def seed_merchant_profiles(
    spark: SparkSession, source: str, table: str, dry_run: bool = False
):
    """Load merchant syncs into the profile lookup table used for scoring."""
    feed = read_files(spark, source, schemas.MERCHANT_SYNC)
    return seed_profiles(feed, profile_table(spark, table), dry_run)


def score(
    spark: SparkSession,
    warehouse: str,
    profiles: str,
    output: str,
    models: str | None = None,
):
    """Write each loaded payment's rule score to a new directory.

    The output includes the score components or, given a model store, the active model's prediction.
    """
    catalog = Warehouse(spark, warehouse)
    profiles_df = read_files(spark, profiles, PROFILE_SCHEMA)
    payments = catalog.read("fct_transactions")
    if models:
        features_df = features.with_context(
            payments, profiles_df, catalog.read("dim_card_bins")
        )
        predictions = ModelStore(spark, models).load().predict(features_df)
        scores = predictions.select("transaction_id", "rule_score", "fraud_probability")
    else:
        scores = rules.explain_scores(payments, profiles_df)
    scores.write.parquet(output)


def expire_decisions(spark: SparkSession, decisions: str, now: datetime | None = None):
    """Delete decisions whose TTL has expired."""
    DecisionStore(spark, decisions).expire(now or datetime.now(UTC))


def build_features(
    spark: SparkSession,
    warehouse: str,
    profiles: str,
    output: str,
    since: date | None = None,
):
    """Write model features for all loaded payments, or overwrite them from a given date onward."""
    catalog = Warehouse(spark, warehouse)
    profiles_df = read_files(spark, profiles, PROFILE_SCHEMA)
    payments = catalog.read("fct_transactions")
    card_bins = catalog.read("dim_card_bins")
    features.write_feature_table(payments, profiles_df, card_bins, output, since)


def train_model(spark: SparkSession, warehouse: str, profiles: str, models: str):
    """Train the live fraud model on all labelled payments and deploy it."""
    payments = Warehouse(spark, warehouse).read("fct_transactions")
    profiles_df = read_files(spark, profiles, PROFILE_SCHEMA)
    return train_live_model(payments, profiles_df, ModelStore(spark, models))


def train_batch_model(
    spark: SparkSession,
    warehouse: str,
    profiles: str,
    models: str,
    holdout_from: date,
    boosted: bool = False,
):
    """Train logistic regression or boosted trees on pre-holdout data and evaluate on the holdout."""
    catalog = Warehouse(spark, warehouse)
    profiles_df = read_files(spark, profiles, PROFILE_SCHEMA)
    payments = catalog.read("fct_transactions")
    model_store = ModelStore(spark, models)
    if boosted:
        retrain_boosted(
            payments,
            profiles_df,
            catalog.read("dim_card_bins"),
            model_store,
            holdout_from,
        )
    else:
        retrain_logistic(payments, profiles_df, model_store, holdout_from)


def retrain_model(
    spark: SparkSession, warehouse: str, profiles: str, models: str, holdout_from: date
) -> DataFrame:
    """Retrain on labels corrected by reviews and chargebacks, and promote the model if better."""
    catalog = Warehouse(spark, warehouse)
    table_names = "fct_transactions", "fct_fraud_alerts", "fct_chargebacks"
    inputs = *map(catalog.read, table_names), read_files(
        spark, profiles, PROFILE_SCHEMA
    )
    model_store = ModelStore(spark, models)
    card_bins = catalog.read("dim_card_bins")
    return feedback.retrain_with_feedback(*inputs, model_store, holdout_from, card_bins)
