"""A classifier that predicts, at a session's first reading, whether a second will follow."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.operators.aggregates import Aggregate
from rillwork.operators.readings import (
    DEFAULT_SESSION_CONFIG,
    SESSION_KEYS,
    SessionConfig,
    sessionize_readings,
)
from rillwork.paths import PathLike
from rillwork.scratch import materialize, materialize_with_metrics
from rillwork.sinks.tables import SnapshotTable

FEATURES = ("log_first_intensity", "log_previous_size")
TERMS = ("intercept", *FEATURES)


def session_examples(
    messages: DataFrame, config: SessionConfig = DEFAULT_SESSION_CONFIG
) -> DataFrame:
    """Materialize one row per session with the label `repeated` and the `FEATURES` known at its first arrival."""
    session_agg = Aggregate(
        summarise={
            "reading_count": F.count("*"),
            "first": F.min(F.struct("arrived_ms", "intensity"))["intensity"],
        },
        merge={
            "reading_count": F.sum("reading_count"),
            "first": F.min_by("first", "start_ms"),
        },
    )
    # A key's sessions are more than the session gap apart, so the time range bounds each window partition's size.
    previous_size = F.lag("reading_count", default=0).over(
        Window.partitionBy(*SESSION_KEYS).orderBy("start_ms")
    )
    examples = sessionize_readings(messages, config, session_agg).select(
        *SESSION_KEYS,
        "start_ms",
        (F.col("reading_count") > 1).alias("repeated"),
        F.log("first").alias("log_first_intensity"),
        F.log1p(previous_size).alias("log_previous_size"),
    )
    return materialize(examples, "session-examples")


class RepeatClassifier:
    """A logistic regression model over `session_examples`, stored as one row of coefficients."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.coefficients = SnapshotTable(spark, path)

    def train(self, examples: DataFrame, l2_penalty: float = 0.005) -> None:
        """Minimise the mean log loss plus `l2_penalty` times the squared weights. The intercept is not regularised.

        Unless both classes are present, there is no optimum and the coefficients are null.
        """
        weighted_examples = examples.groupBy(
            *FEATURES, F.col("repeated").cast("double").alias("label")
        ).count()
        weighted_examples, label_metrics = materialize_with_metrics(
            weighted_examples, "distinct-examples", both=F.min("label") < F.max("label")
        )
        values = [None] * len(TERMS)
        if label_metrics["both"]:
            # MLlib's L2 term is regParam / 2 times the squared weights, so double the penalty.
            estimator = LogisticRegression(
                weightCol="count",
                regParam=2 * l2_penalty,
                standardization=False,
                tol=1e-14,
            )
            model = estimator.fit(
                VectorAssembler(
                    inputCols=list(FEATURES), outputCol="features"
                ).transform(weighted_examples)
            )
            values = [model.intercept, *map(float, model.coefficients.toArray())]
        coefficient_cols = (
            F.lit(value).cast("double").alias(term)
            for term, value in zip(TERMS, values)
        )
        self.coefficients.replace(
            examples.sparkSession.range(1, numPartitions=1).select(*coefficient_cols)
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the `probability` predicted by the stored model."""
        coefficients = self.coefficients.read().first()
        weights = {term: F.lit(coefficients[term]).cast("double") for term in TERMS}
        log_odds = sum(
            (weights[name] * F.col(name) for name in FEATURES), weights["intercept"]
        )
        return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
