"""Model retraining on labels corrected by analyst verdicts and chargebacks."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, desc, isnotnull, lit, when

from tillwatch.operators.dedup import first_per_key
from tillwatch.scoring import features
from tillwatch.scoring.models import ModelStore, area_under_roc, logistic_regression
from tillwatch.scoring.profiles import with_profile
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.schemas import BIGINT, BOOLEAN, CARD_BIN, DOUBLE, INT, schema_of
from tillwatch.sources.scratch import materialized

log = logging.getLogger(__name__)

RETRAIN_OUTCOME_SCHEMA = schema_of(
    training_rows=BIGINT,
    holdout_rows=BIGINT,
    holdout_frauds=BIGINT,
    corrected_by_chargebacks=BIGINT,
    corrected_by_analysts=BIGINT,
    champion_auc=DOUBLE,
    challenger_auc=DOUBLE,
    promoted=BOOLEAN,
    version_in_service=INT,
)


def with_corrected_labels(
    payments: DataFrame, alerts: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Correct ``is_fraudulent`` from the best evidence and record its origin in ``label_source``.

    A chargeback marks a payment as fraud, as it does in the warehouse. Otherwise the latest
    conclusive review applies, falling back to the original label, preserved as ``stored_label``.
    """
    conclusive_reviews = alerts.filter(
        col("resolution").isin("confirmed_fraud", "false_positive")
    )
    latest_reviews = first_per_key(
        conclusive_reviews, ["transaction_id"], [desc("review_ts"), "resolution"]
    )
    verdicts = latest_reviews.select(
        "transaction_id", (col("resolution") == "confirmed_fraud").alias("verdict")
    )
    disputes = (
        chargebacks.select("transaction_id")
        .distinct()
        .withColumn("disputed", lit(True))
    )
    label_source = when(col("disputed"), "chargeback").when(
        isnotnull("verdict"), "analyst"
    )
    return (
        payments.join(verdicts, "transaction_id", "left")
        .join(disputes, "transaction_id", "left")
        .withColumns(
            {
                "stored_label": col("is_fraudulent"),
                "is_fraudulent": coalesce("disputed", "verdict", "is_fraudulent"),
                "label_source": label_source.otherwise("stored"),
            }
        )
        .drop("disputed", "verdict")
    )


def retrain_with_feedback(
    payments: DataFrame,
    alerts: DataFrame,
    chargebacks: DataFrame,
    profiles: DataFrame,
    store: ModelStore,
    holdout_from: date,
    card_bins: DataFrame | None = None,
    min_gain: float = 0.0,
) -> DataFrame:
    """Run a champion/challenger comparison on corrected labels and return a one-row summary.

    The challenger uses the champion's model type and features. Both are evaluated on the corrected
    labels from ``holdout_from`` on, restricted to dates after the champion's training data; the
    challenger trains on the remaining dates. It is promoted only if it improves ROC AUC by more
    than ``min_gain``. If the store is empty, a champion is first trained on the original labels.
    """
    spark = payments.sparkSession
    corrected = with_corrected_labels(payments, alerts, chargebacks)
    if store.current_version() and store.load().needs_context():
        issuers = (
            create_literal_df(spark, [], CARD_BIN) if card_bins is None else card_bins
        )
        inputs = features.with_context(corrected, profiles, issuers)
    else:
        inputs = with_profile(corrected, profiles)
    inputs = inputs.drop(
        "transaction_id", "card_token", "fraud_score", "fraud_decision"
    )
    with materialized(spark, inputs) as df:
        return create_literal_df(
            spark,
            [_run_champion_challenger(df, store, holdout_from, min_gain)],
            RETRAIN_OUTCOME_SCHEMA,
        )


def _run_champion_challenger(
    df: DataFrame, store: ModelStore, holdout_from: date, min_gain: float
) -> tuple:
    label = col("is_fraudulent")
    is_holdout = col("transaction_date") >= holdout_from
    if not store.current_version():
        uncorrected = df.filter(~is_holdout).withColumn(
            "is_fraudulent", col("stored_label")
        )
        store.promote(
            store.train(uncorrected, features.LIVE_FEATURES, logistic_regression())
        )
    champion = store.load()
    if champion.trained_through:
        is_holdout &= col("transaction_date") > champion.trained_through
    challenger = store.train(
        df.filter(~is_holdout), champion.feature_names, champion.same_kind()
    )

    scored = challenger.predict(
        champion.predict(df.filter(is_holdout), "champion"), "challenger"
    )
    auc_scores = area_under_roc(scored, "champion", "challenger")
    champion_auc = auc_scores["champion"]
    challenger_auc = auc_scores["challenger"]
    promoted = challenger_auc is not None and challenger_auc > champion_auc + min_gain
    version = (
        store.promote(challenger, auc_scores) if promoted else store.current_version()
    )
    log.info("Area under ROC: %s; version %d is in service", auc_scores, version)

    label_changed = ~label.eqNullSafe(col("stored_label"))
    counts = df.agg(
        count_if(~is_holdout & label.isNotNull()),
        count_if(is_holdout & label.isNotNull()),
        count_if(is_holdout & label),
        count_if(label_changed & (col("label_source") == "chargeback")),
        count_if(label_changed & (col("label_source") == "analyst")),
    ).first()
    return *counts, champion_auc, challenger_auc, promoted, version
