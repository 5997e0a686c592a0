"""Training, evaluation and versioned storage of MLlib fraud models."""

import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, lit, zeroifnull

from tillwatch.functions.numbers import ratio
from tillwatch.operators.running import ROWS_PER_TASK, with_preceding_aggregates
from tillwatch.scoring import features
from tillwatch.scoring.profiles import with_profile
from tillwatch.sources.files import Journal
from tillwatch.sources.scratch import cached, materialize, materialized

log = logging.getLogger(__name__)

# Fitting scans the data dozens of times, so coalesce it into few partitions of up to about this size.
EXAMPLES_PER_TASK = 1_000_000

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (LogisticRegressionModel, GBTClassificationModel)
}


@dataclass(frozen=True)
class FraudModel:
    """A classifier with its feature names and its directory in the model store.

    If the training data lacked either class, there is no classifier and ``base_rate`` is predicted.
    ``trained_through`` is the latest payment date in the training data, in ISO format.
    """

    feature_names: Sequence[str]
    base_rate: float
    classifier: Model | None = None
    folder: str | None = None
    trained_through: str | None = None

    def needs_context(self) -> set[str]:
        """Return the features that need more than a payment and its merchant profile."""
        return set(self.feature_names) - set(features.TIME_AWARE_FEATURES)

    def same_kind(self) -> Estimator:
        """Return a new estimator for the same model type."""
        is_boosted = isinstance(self.classifier, GBTClassificationModel)
        return boosted_trees() if is_boosted else logistic_regression()

    def predict(
        self, profiled: DataFrame, output: str = "fraud_probability"
    ) -> DataFrame:
        """Add the predicted fraud probability as the ``output`` column."""
        if self.classifier is None:
            return profiled.withColumn(output, lit(self.base_rate))
        inputs = profiled.withColumn(
            "features", features.feature_vector(self.feature_names)
        )
        return (
            self.classifier.transform(inputs)
            .withColumn(output, vector_to_array(col("probability"))[1])
            .drop("features", "rawPrediction", "probability", "prediction")
        )

    def score(self, profiled: DataFrame) -> DataFrame:
        """Set ``fraud_score``. As a ``Scorer``, this can replace the rules in any scoring job."""
        if unavailable_features := self.needs_context():
            raise ValueError(
                f"a live record does not tell {', '.join(sorted(unavailable_features))}"
            )
        return self.predict(profiled, "fraud_score")


class ModelStore:
    """A file-based registry of model versions. The most recently promoted version is active."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._journal = Journal(spark, f"{path}/_versions")

    def current_version(self) -> int:
        """Return the active version, or 0 if there is none."""
        return self._journal.last_number()

    def train(
        self, profiled: DataFrame, feature_names: Sequence[str], estimator: Estimator
    ) -> FraudModel:
        """Fit a model on all rows with an ``is_fraudulent`` label. It is saved but not promoted."""
        examples = profiled.filter(isnotnull("is_fraudulent")).select(
            features.feature_vector(feature_names).alias("features"),
            col("is_fraudulent").cast("double").alias("label"),
            "transaction_date",
        )
        with cached(examples):
            agg_exprs = zeroifnull(avg("label")), F.max("transaction_date").cast(
                "string"
            )
            count, base_rate, max_date = examples.agg(F.count("*"), *agg_exprs).first()
            if base_rate in (0, 1):
                return FraudModel(feature_names, base_rate, trained_through=max_date)
            cores = examples.sparkSession.sparkContext.defaultParallelism
            tasks_per_core = math.ceil(count / (cores * EXAMPLES_PER_TASK))
            fitted = estimator.fit(examples.coalesce(cores * tasks_per_core))
        folder = f"model-{uuid.uuid4().hex}"
        fitted.save(f"{self.path}/{folder}")
        # Reload the saved model. It is the copy that will be served, and it omits the training
        # summary, which references the session and cannot always be serialised to executors.
        return FraudModel(
            feature_names,
            base_rate,
            fitted.load(f"{self.path}/{folder}"),
            folder,
            max_date,
        )

    def promote(
        self, model: FraudModel, quality: Mapping[str, float | None] | None = None
    ) -> int:
        """Activate a model from this store, record its metrics and return its version."""
        record = {
            "kind": type(model.classifier).__name__,
            "folder": model.folder,
            "features": list(model.feature_names),
            "base_rate": model.base_rate,
            "trained_through": model.trained_through,
            "quality": dict(quality or {}),
        }
        version = self.current_version() + 1
        self._journal.write(version, record)
        return version

    def load(self, version: int | None = None) -> FraudModel:
        """Load the given model version, defaulting to the active one."""
        version = version or self.current_version()
        if not version:
            raise FileNotFoundError(f"no model is stored at {self.path}")
        record = self._journal.read(version)
        model_class = _MODEL_CLASSES.get(record["kind"])
        classifier = (
            model_class.load(f"{self.path}/{record['folder']}") if model_class else None
        )
        metadata = record["folder"], record.get("trained_through")
        return FraudModel(
            record["features"], record["base_rate"], classifier, *metadata
        )


def logistic_regression() -> Estimator:
    """Create a logistic regression, lightly regularised to keep rare categories' weights finite."""
    return LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5)


def boosted_trees() -> Estimator:
    """Create a shallow GBT classifier. The step size is 1 because rare fraud gives small gradients."""
    return GBTClassifier(
        maxIter=20, maxDepth=3, stepSize=1.0, minInstancesPerNode=50, seed=1
    )


def area_under_roc(scored: DataFrame, *score_cols: str) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column.

    Exact scores are ranked in blocks to avoid a single-task sort, and ties count as half.
    The result is ``None`` unless both classes are present.
    """
    is_fraud = col("is_fraudulent")
    label_counts = (
        scored.select(is_fraud, *(col(name).cast("double") for name in score_cols))
        .unpivot("is_fraudulent", list(score_cols), "score", "value")
        .groupBy("score", "value")
        .agg(
            count_if(is_fraud).cast("double").alias("bad"),
            count_if(~is_fraud).alias("good"),
        )
    )
    negatives_outranked = col("good_below") + col("good") / 2
    auc = ratio(F.sum(col("bad") * negatives_outranked), F.sum("bad") * F.sum("good"))
    with materialized(scored.sparkSession, label_counts) as counts:
        num_blocks = math.ceil(counts.count() / ROWS_PER_TASK)
        ranked = with_preceding_aggregates(
            counts, "score", ["value"], num_blocks, {"good_below": col("good")}
        )
        return dict.fromkeys(score_cols) | dict(
            ranked.groupBy("score").agg(auc).collect()
        )


def train_live_model(
    payments: DataFrame, profiles: DataFrame, store: ModelStore
) -> int:
    """Train and promote a logistic regression on the full history using ``LIVE_FEATURES``."""
    profiled = with_profile(payments, profiles)
    return store.promote(
        store.train(profiled, features.LIVE_FEATURES, logistic_regression())
    )


def train_card_aware_model(
    payments: DataFrame, profiles: DataFrame, card_bins: DataFrame, store: ModelStore
) -> int:
    """Train and promote boosted trees on the full history using ``CARD_AWARE_FEATURES``."""
    enriched = features.with_context(payments, profiles, card_bins)
    return store.promote(
        store.train(enriched, features.CARD_AWARE_FEATURES, boosted_trees())
    )


def retrain_logistic(
    payments: DataFrame, profiles: DataFrame, store: ModelStore, holdout_from: date
) -> DataFrame:
    """Train and promote a logistic regression on pre-holdout payments, and score the holdout set."""
    profiled = with_profile(payments, profiles)
    return _retrain(
        profiled,
        features.TIME_AWARE_FEATURES,
        logistic_regression(),
        store,
        holdout_from,
    )


def retrain_boosted(
    payments: DataFrame,
    profiles: DataFrame,
    card_bins: DataFrame,
    store: ModelStore,
    holdout_from: date,
) -> DataFrame:
    """Train and promote boosted trees with card features, and score the holdout set."""
    enriched = features.with_context(payments, profiles, card_bins)
    enriched = materialize(
        enriched.drop("card_token", "fraud_score", "fraud_decision", "chargeback_flag")
    )
    return _retrain(
        enriched,
        features.CARD_AWARE_FEATURES,
        boosted_trees(),
        store,
        holdout_from,
        "rule_score",
    )


def _retrain(
    df: DataFrame,
    feature_names: Sequence[str],
    estimator: Estimator,
    store: ModelStore,
    holdout_from: date,
    *baseline_cols: str,
) -> DataFrame:
    is_holdout = col("transaction_date") >= holdout_from
    model = store.train(df.filter(~is_holdout), feature_names, estimator)
    scored = model.predict(df.filter(is_holdout))
    auc_scores = area_under_roc(scored, "fraud_probability", *baseline_cols)
    version = store.promote(model, auc_scores)
    log.info(
        "Model version %d, area under ROC from %s on: %s",
        version,
        holdout_from,
        auc_scores,
    )
    return scored.select(
        "transaction_id", "is_fraudulent", *baseline_cols, "fraud_probability"
    )
