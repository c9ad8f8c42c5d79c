"""A linear classifier over string tokens and a deterministic holdout split for evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform, when

from labelgraph.functions import ColumnOrName, as_column, prevent_filter_pushdown
from labelgraph.runtime import materialize_measured
from labelgraph.sources.stored import current_folder, mark_finished, next_folder

NUM_HASHED_FEATURES = 1 << 16
MAX_ITERATIONS = 30
PRIOR_WEIGHT = 0.1

# Floating-point sums across tasks vary slightly between runs; this precision is reproducible.
STABLE_DECIMALS = 6


def is_held_out(hex_digest: ColumnOrName) -> Column:
    """Check whether an example is in the 25% holdout set (digests starting with 0 to 3)."""
    return as_column(hex_digest) < "4"


def hash_feature(name: str, *values: ColumnOrName) -> Column:
    """Hash a feature name and its values into a single token."""
    return F.hash(
        lit(name), *(coalesce(as_column(v).cast("string"), lit("")) for v in values)
    )


def tokens(name: str, values: ColumnOrName) -> Column:
    """Return one hashed feature for each string in an array."""
    return transform(values, lambda value: hash_feature(name, value))


def _vectorize_tokens(df: DataFrame, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="_features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df)


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression on hashed `tokens`, so model size is independent of vocabulary size."""

    model: LogisticRegressionModel

    @classmethod
    def train(
        cls, examples: DataFrame, path: str, n_classes: int = 2, balanced: bool = False
    ) -> TokenClassifier:
        """Train on `target`, a boolean or class index, and replace the model saved at `path`.

        `balanced` gives all classes equal total weight. One low-weight example with no tokens is
        added per class, so training works even if a class is missing from the data.
        """
        spark = examples.sparkSession
        target = col("target").cast("int")
        grouped = examples.select("tokens", target).groupBy("tokens", "target").count()
        count_aggs = (F.sum(when(target == n, col("count"))) for n in range(n_classes))
        train_df, class_counts = materialize_measured(
            grouped, "training", array(*count_aggs)
        )
        class_sizes = [size or 1 for size in class_counts]
        weights = [
            sum(class_sizes) / n_classes / size if balanced else 1.0
            for size in class_sizes
        ]
        weighted = train_df.select(
            "tokens", "target", (col("count") * lit(weights)[target]).alias("_weight")
        )
        priors = spark.range(n_classes, numPartitions=1).select(
            array(), "id", lit(PRIOR_WEIGHT)
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="target",
            weightCol="_weight",
            probabilityCol="probabilities",
            regParam=1 / sum(class_sizes),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model_dir = next_folder(spark, path)
        estimator.fit(
            _vectorize_tokens(weighted.union(priors), NUM_HASHED_FEATURES)
        ).save(model_dir)
        mark_finished(spark, model_dir)
        # Reload: a newly fitted model references its session, which cannot be serialized to tasks.
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenClassifier:
        """Load the model saved at `path`."""
        return cls(LogisticRegressionModel.load(current_folder(spark, path)))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `tokens` with `probabilities`, an array with one entry per class."""
        scored = self.model.transform(_vectorize_tokens(df, self.model.numFeatures))
        raw = scored.withColumn(
            "probabilities", prevent_filter_pushdown(vector_to_array("probabilities"))
        )
        rounded = (
            F.round(col("probabilities")[n], STABLE_DECIMALS)
            for n in range(self.model.numClasses)
        )
        return raw.select(
            *df.drop("tokens").columns, array(*rounded).alias("probabilities")
        )
