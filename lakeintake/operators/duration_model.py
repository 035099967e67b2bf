"""Predict load duration to distinguish hung loads from large ones.

The model is a ridge regression of log duration on log size and categorical features (the ``traits`` column):
load type, source, entity, workflow, time of day and properties. All features are known when a load starts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators.ledger import FINISHED, get_current_orders
from lakeintake.sources.tables import small_table

# Feature hashing bounds the model size regardless of ledger size. The high-cardinality entity and workflow
# features use a separate bucket range of the same size, so they cannot collide with the other features.
FEATURE_HASH_BUCKETS = 512
# L2 regularization strength, expressed as the number of pseudo-observations in which a feature has no effect.
PRIOR_ORDERS = 10
# Round weights to this many decimals so that floating-point summation order does not affect the result.
WEIGHT_DECIMALS = 6
_MAX_LOG_MILLIS = 43.0
_MODEL_SCHEMA = "intercept double, slope double, effects map<string, double>"
_FEATURE_COLUMNS = (
    "load_type",
    "source_type",
    "source_nid",
    "entity_nid",
    "workflow_name",
    "day_quarter",
)


def build_training_data(states_df: DataFrame) -> DataFrame:
    """Return ``actual_ms``, ``log_size`` and hashed ``traits`` for finished orders with positive size and duration."""
    states_df = states_df.withColumns(
        {
            "actual_ms": F.try_subtract("end_time", "start_time"),
            "day_quarter": F.expr("pmod(start_time DIV 21600000, 4)"),
        }
    )
    orders_df = get_current_orders(
        states_df,
        "load_status",
        "load_time",
        "order_size",
        "actual_ms",
        "order_props",
        *_FEATURE_COLUMNS,
    )
    column_features = F.array(
        *[F.expr(f"concat('{name}=', {name})") for name in _FEATURE_COLUMNS]
    )
    prop_features = F.expr(
        "coalesce(transform(order_props, p -> concat(p.prop_name, '=', p.prop_value)), array())"
    )
    features = F.array_compact(F.concat(column_features, prop_features))
    return orders_df.where(
        f"load_status = '{FINISHED}' AND order_size > 0 AND actual_ms > 0"
    ).select(
        "order_id",
        "load_time",
        "actual_ms",
        F.log("actual_ms").alias("log_ms"),
        F.log("order_size").alias("log_size"),
        F.array_distinct(F.transform(features, _hash_feature)).alias("traits"),
    )


@dataclass(frozen=True)
class DurationModel:
    """Regression model for load duration: ``log(ms) = intercept + slope * log(size) + sum(feature effects)``.

    A model fitted on an empty dataset has no intercept and predicts null.
    """

    intercept: float | None = None
    slope: float = 0.0
    effects: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit_line(cls, training_df: DataFrame) -> DurationModel:
        """Fit the baseline model: an ordinary least squares regression of log duration on log size."""
        mean_log_ms, mean_log_size, slope = training_df.selectExpr(
            "avg(log_ms)",
            "avg(log_size)",
            "if(min(log_size) < max(log_size), regr_slope(log_ms, log_size), 0D)",
        ).first()
        return (
            cls()
            if mean_log_ms is None
            else cls(
                _round_weight(mean_log_ms - slope * mean_log_size), _round_weight(slope)
            )
        )

    @classmethod
    def fit(cls, training_df: DataFrame) -> DurationModel:
        """Fit a ridge regression on ``build_training_data`` output; rarer features are shrunk more strongly."""
        vocab = sorted(
            bucket
            for (bucket,) in training_df.select(F.explode("traits"))
            .distinct()
            .collect()
        )
        if not vocab:
            return cls()
        encoded_df = CountVectorizerModel.from_vocabulary(
            vocab, inputCol="traits", outputCol="flags"
        ).transform(training_df)
        features_df = VectorAssembler(
            inputCols=["log_size", "flags"], outputCol="features"
        ).transform(encoded_df)
        penalty = PRIOR_ORDERS / training_df.count()
        ridge = LinearRegression(
            labelCol="log_ms", solver="normal", standardization=False, regParam=penalty
        )
        model = ridge.fit(features_df)
        slope, *effects = map(_round_weight, model.coefficients.toArray())
        return cls(_round_weight(model.intercept), slope, dict(zip(vocab, effects)))

    def predicted_ms(self) -> Column:
        """Return the predicted duration for each ``build_training_data`` row, clamped to be positive and finite."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        log_ms = F.col("log_size") * self.slope + self.intercept
        if self.effects:
            effects_by_bucket = [
                self.effects.get(str(bucket), 0.0)
                for bucket in range(2 * FEATURE_HASH_BUCKETS)
            ]
            effects = F.expr(
                f"array({', '.join(f'{effect}D' for effect in effects_by_bucket)})"
            )
            log_ms = F.aggregate(
                "traits",
                log_ms,
                lambda acc, bucket: acc + F.get(effects, bucket.cast("int")),
            )
        return F.exp(F.least(F.greatest(log_ms, F.lit(0.0)), F.lit(_MAX_LOG_MILLIS)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a single-row Parquet table."""
        small_table(spark, [asdict(self)], _MODEL_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DurationModel:
        """Load a model written by ``save``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(folder).first())


def mean_absolute_log_error(predicted_ms: Column) -> Column:
    """Return an aggregate expression for the mean of ``abs(ln(predicted_ms / actual_ms))``."""
    return F.avg(F.abs(F.log(predicted_ms / F.col("actual_ms"))))


def _hash_feature(trait: Column) -> Column:
    bucket_offset = F.when(
        trait.rlike("^(entity_nid|workflow_name)="), FEATURE_HASH_BUCKETS
    ).otherwise(0)
    return (
        bucket_offset + F.pmod(F.xxhash64(trait), F.lit(FEATURE_HASH_BUCKETS))
    ).cast("string")


def _round_weight(value: float) -> float:
    return round(float(value), WEIGHT_DECIMALS)
