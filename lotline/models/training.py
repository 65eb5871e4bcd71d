"""Shared code for the per-listing models: train/test split, features, fitting, persistence and scoring.

All models are linear over tokens, with numeric features bucketed. Feature hashing avoids a vocabulary limit as
the table grows and keeps the gradients at a fixed size. L2 regularization shrinks the weights of rare tokens.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import distinct_words
from lotline.sources.folders import check_replaceable

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"
# Hold out every fifth listing id, so the split is deterministic across runs.
TEST_SPLIT_MODULUS = 5
MIN_TRAIN_ROWS = 3


class Training(NamedTuple):
    """Training summary: the number of training rows, the number of iterations, and whether the fit converged."""

    train_rows: int
    steps: int
    converged: bool


class ScoringResult(NamedTuple):
    """Predictions for all listings, a test set report, and the training summary if a model was trained."""

    predictions: DataFrame
    report: DataFrame
    training: Training | None


class SavedModel(NamedTuple):
    """Storage location of a model. With ``reuse``, the existing model is loaded and training is skipped."""

    path: str
    reuse: bool = False


def assign_split(is_labeled: Column) -> Column:
    """Assign labeled listings to ``train`` or ``test``, and all others to ``unlabeled``."""
    split = F.when(F.col("listing_id") % TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)
    return F.when(is_labeled, split).otherwise(UNLABELED).alias("split")


def build_feature_tokens(**features: Column) -> Column:
    """Return the words of ``title`` plus one ``name=value`` token per feature. Null values also get a token."""
    tokens = [
        F.concat_ws("=", F.lit(f"#{name}"), value.cast("string"))
        for name, value in features.items()
    ]
    return F.concat(distinct_words(F.col("title")), F.array(*tokens)).alias("tokens")


def log_bucket(value: Column, per_doubling: int = 1) -> Column:
    """Return the log-scale bucket of ``value``, or null if it is not positive."""
    return F.round(per_doubling * F.log2(value))


class LinearEstimator(NamedTuple):
    """A linear estimator that predicts ``target`` from the ``tokens`` column.

    ``shrinkage`` is the L2 penalty expressed in rows: a token needs about that many to have much effect.
    Training stops when the loss changes by less than ``tolerance``. ``max_steps`` is only a safeguard against
    non-convergence, and reaching it logs a warning.
    """

    estimator: Estimator
    shrinkage: float
    buckets: int = 2**18
    tolerance: float = 1e-4
    max_steps: int = 1000

    def model_for(
        self, examples: DataFrame, saved: SavedModel | None
    ) -> tuple[PipelineModel | None, Training | None]:
        """Fit or load a model and return it with its training summary. Both are ``None`` with too few training rows.

        A model is reloaded after saving, so this run scores with the same model that a later run would load.
        """
        if saved is None:
            return self._fit(examples)
        training = None
        if not saved.reuse:
            check_replaceable(examples.sparkSession, saved.path, marked_in="metadata")
            model, training = self._fit(examples)
            if model is None:
                return None, None
            model.write().overwrite().save(saved.path)
        return PipelineModel.load(saved.path), training

    def _fit(self, examples: DataFrame) -> tuple[PipelineModel | None, Training | None]:
        train_df = examples.where(F.col("split") == TRAIN)
        train_count = train_df.count()
        if train_count < MIN_TRAIN_ROWS:
            return None, None
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=self.buckets,
            binary=True,
        )
        estimator = self.estimator.copy().setParams(
            labelCol="target", standardization=False
        )
        estimator.setParams(
            regParam=self.shrinkage / train_count,
            maxIter=self.max_steps,
            tol=self.tolerance,
        )
        model = estimator.fit(hashing_tf.transform(train_df))
        iterations = model.summary.totalIterations
        # Drop the summary: it references the session, which is not serializable once a job has observed metrics in it.
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        if iterations >= self.max_steps:
            logging.getLogger(__name__).warning(
                "Training had not converged after %d steps.", iterations
            )
        return PipelineModel([hashing_tf, model]), Training(
            train_count, iterations, iterations < self.max_steps
        )


def error_report(scored: DataFrame, predicted: Column) -> DataFrame:
    """Return the test set RMSE of the model and of a baseline that always predicts the training mean."""
    target = F.col("target")
    test_target = F.when(F.col("split") == TEST, target)
    baseline_bias = F.avg(test_target) - F.avg(F.when(F.col("split") == TRAIN, target))
    return scored.agg(
        F.count(test_target).alias("test_rows"),
        F.sqrt(F.avg((test_target - predicted) ** 2)).alias("test_error"),
        F.sqrt(F.var_pop(test_target) + baseline_bias**2).alias("baseline_error"),
    )
