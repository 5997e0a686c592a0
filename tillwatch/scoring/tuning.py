"""Scorer tuning: rule backtesting, score calibration and weight refitting."""

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tillwatch.functions.numbers import decimal_mean, sum_money, ratio
from tillwatch.functions.risk import decision
from tillwatch.scoring import rules
from tillwatch.scoring.profiles import with_profile
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.schemas import DOUBLE, STRING, schema_of
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import Table

# All (factor, level) pairs that have a weight.
FACTOR_LEVELS = [
    *(("risk_tier", tier) for tier in rules.TIER_WEIGHTS),
    *(("channel", channel) for channel in rules.CHANNEL_WEIGHTS),
    *(("amount_band", band) for band in rules.AMOUNT_WEIGHTS),
]
WEIGHT_SCHEMA = schema_of(factor=STRING, level=STRING, weight=DOUBLE)

_MAX_NEWTON_STEPS = 200


def backtest(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate historical payments by channel, stored decision and current rule decision."""
    is_fraud = col("is_fraudulent")
    return (
        rules.with_rule_score(with_profile(payments, profiles))
        .groupBy(
            "channel",
            col("fraud_decision").alias("stored_decision"),
            decision(col("rule_score")).alias("rule_decision"),
        )
        .agg(
            count("*").alias("total_transactions"),
            sum_money("amount_usd").alias("total_volume"),
            count_if(is_fraud).alias("fraud_count"),
            count_if(~is_fraud).alias("legitimate_count"),
            sum_money(when(is_fraud, col("amount_usd"))).alias("fraud_volume"),
            decimal_mean("rule_score").alias("avg_rule_score"),
            decimal_mean("fraud_score").alias("avg_stored_score"),
        )
    )


def calibrate_scores(payments: DataFrame) -> DataFrame:
    """Estimate the fraud probability for each stored score using isotonic regression.

    Scores have four decimal places, so the model is fitted on at most 10,001 weighted points.
    """
    valid_df = payments.filter(
        isnotnull("is_fraudulent") & col("fraud_score").between(0, 1)
    )
    counts_df = materialize(_label_counts(valid_df, "fraud_score"))
    training_df = counts_df.withColumns(
        {
            "features": col("fraud_score").cast("double"),
            "label": ratio("fraud_count", "total_transactions"),
        }
    )
    estimator = IsotonicRegression(
        weightCol="total_transactions", predictionCol="fraud_probability"
    )
    return estimator.fit(training_df).transform(training_df).drop("features", "label")


def refit_weights(
    payments: DataFrame, profiles: DataFrame, weights_path: str
) -> DataFrame:
    """Fit and save log-odds factor weights; return the fraud probability per level combination.

    Spark aggregates the payments into label counts per combination of levels. These counts (at most
    80 rows) are sufficient statistics, so fitting takes one pass regardless of the input size.
    """
    spark = payments.sparkSession
    labelled_df = with_profile(payments.filter(isnotnull("is_fraudulent")), profiles)
    levels = rules.factor_levels()
    counts_df = _label_counts(labelled_df.withColumns(levels), *levels)
    count_rows = counts_df.collect()

    design = np.array(
        [
            [1.0, *(row[name] == level for name, level in FACTOR_LEVELS)]
            for row in count_rows
        ]
    )
    design = design.reshape(len(count_rows), len(FACTOR_LEVELS) + 1)
    trials = np.array([row.total_transactions for row in count_rows])
    fraud_counts = np.array([row.fraud_count for row in count_rows])
    weights = _fit_ridge_logistic(design, trials, fraud_counts)

    terms = [("intercept", ""), *FACTOR_LEVELS]
    weight_rows = [
        (factor, str(level), weight) for (factor, level), weight in zip(terms, weights)
    ]
    Table(spark, weights_path).overwrite(
        create_literal_df(spark, weight_rows, WEIGHT_SCHEMA).coalesce(1)
    )
    predictions = [
        (*row, prob) for row, prob in zip(count_rows, _logistic(design @ weights))
    ]
    return create_literal_df(
        spark, predictions, schema_of(counts_df.schema, fraud_probability=DOUBLE)
    )


def _label_counts(payments: DataFrame, *keys: str) -> DataFrame:
    return payments.groupBy(*keys).agg(
        count("*").alias("total_transactions"),
        count_if("is_fraudulent").alias("fraud_count"),
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, fraud_counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression by damped Newton steps; the intercept is unpenalized."""
    weights = np.zeros(design.shape[1])
    if fraud_counts.sum() in (0, trials.sum()):
        weights[0] = np.inf if fraud_counts.sum() else -np.inf
        return weights
    weights[0] = np.log(fraud_counts.sum() / (trials - fraud_counts).sum())
    penalty = np.diag([0.0] + [1.0] * (len(weights) - 1))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _logistic(design @ weights)
        gradient = design.T @ (trials * probs - fraud_counts) + penalty @ weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-10:
            return weights
    raise ArithmeticError(f"the weights did not converge in {_MAX_NEWTON_STEPS} steps")
