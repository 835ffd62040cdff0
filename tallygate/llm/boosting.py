"""Binary classifiers on Spark ML's gradient-boosted trees, with optional isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.storage import Workspace

_EXAMPLES_PER_TASK = 50_000


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, taking those with the lowest key hashes.

    Most rows are filtered out map-side, so only about twice ``max_rows`` are shuffled.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**53)) / 2**53
    num_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    return (
        df.filter(key_hash * num_keys <= 2 * max_rows)
        .distinct()
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters that control ensemble size and learning rate."""

    trees: int = 12
    depth: int = 3
    step: float = 0.4
    min_leaf: int = 3


@dataclass(frozen=True)
class BoostedClassifier:
    """Binary classifier that predicts the probability of label 1.

    Examples have a ``label`` of 0 or 1 and a ``features`` array. Training is skipped unless both
    classes are present; the probability is then the only observed label, or 0 for empty input.
    """

    trees: GBTClassificationModel | None
    base_rate: float
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, params: BoostingParams = BoostingParams()
    ) -> BoostedClassifier:
        with Workspace(train_df.sparkSession, "boosting") as workspace:
            train_df = workspace.store(train_df.select("label", "features"))
            row_count, base_rate = train_df.agg(F.count("*"), F.avg("label")).first()
            if base_rate in (None, 0, 1):
                return cls(None, base_rate or 0.0)
            # Split thresholds come from a sample, so sort by hash for a deterministic row order.
            partitioned_df = train_df.repartition(row_count // _EXAMPLES_PER_TASK + 1)
            partitioned_df = partitioned_df.sortWithinPartitions(
                F.xxhash64("features", "label")
            )
            estimator = GBTClassifier(
                maxIter=params.trees,
                maxDepth=params.depth,
                stepSize=params.step,
                minInstancesPerNode=params.min_leaf,
                checkpointInterval=-1,
                seed=0,
            )
            vectors_df = partitioned_df.withColumn(
                "features", array_to_vector(F.col("features"))
            )
            return cls(estimator.fit(vectors_df), base_rate)

    def calibrated(self, holdout_df: DataFrame) -> BoostedClassifier:
        """Return a classifier calibrated by isotonic regression on held-out examples.

        Synthetic points at (0, 0) and (1, 1) keep the mapping defined when examples are scarce.
        """
        if self.trees is None:
            return self
        scored_df = self.with_probability(holdout_df, F.col("features"), "score")
        endpoints_df = holdout_df.sparkSession.range(0, 2, 1, 1).selectExpr(
            "double(id)", "id"
        )
        points_df = scored_df.select("score", "label").union(endpoints_df)
        isotonic = IsotonicRegression(featuresCol="score", predictionCol="calibrated")
        return replace(self, calibration=isotonic.fit(points_df))

    def with_probability(
        self, df: DataFrame, features: Column, output_col: str
    ) -> DataFrame:
        """Add the predicted probability as ``output_col``, replacing any column of that name."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        # Nest the input columns in a struct to avoid name collisions with model output columns.
        nested_df = df.select(F.struct("*"), array_to_vector(features)).toDF(
            "row", "features"
        )
        score = vector_to_array(F.col("probability"))[1]
        scored_df = self.trees.transform(nested_df).select("row", score.alias("score"))
        if self.calibration is not None:
            scored_df = self.calibration.transform(scored_df).withColumn(
                "score", F.col("calibrated")
            )
        row_struct = F.col("row").withField(output_col, F.col("score"))
        return scored_df.select(row_struct.alias("row")).select("row.*")
