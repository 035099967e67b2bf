"""Text quality scoring with an additive model over ``TextFeatures``, whose tables can be inspected and plotted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.additive_model import AdditiveModel, BoostingConfig
from lakeintake.llm.arrays import to_list_array
from lakeintake.llm.frames import text_bytes, use_small_batches
from lakeintake.llm.text_features import TextFeatures, compute_feature_matrix


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    Null ids and labels other than 0 and 1 are dropped. Labels are deduplicated, and only one text is
    used per id. With no training examples, the model scores every text 0.5.
    Features are extracted on the executors; the texts are never collected to the driver.
    """
    use_small_batches(docs.sparkSession)
    labels_df = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    labels_df = labels_df.where("id IS NOT NULL AND label IN (0, 1)").distinct()
    texts_df = docs.select(
        F.col(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    sample_df = (
        labels_df.join(texts_df, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_examples)
    )
    featurize = F.arrow_udf(_extract_feature_lists, "array<double>")
    features_df = texts_df.join(F.broadcast(sample_df), "id").select(
        "id", "label", featurize("text").alias("features")
    )
    examples = (
        features_df.groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    examples = examples.sort_by([("id", "ascending"), ("label", "ascending")])
    feature_matrix = np.array(examples["features"].to_pylist()).reshape(
        len(examples), len(TextFeatures._fields)
    )
    return boosting.fit(feature_matrix, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` is at least 0.5, else 0).

    Existing columns with these names are replaced. Null or blank text is scored as empty. Each score depends
    only on the row's full text, so duplicate rows get identical results and empty input produces empty
    output. No shuffle is required, and task memory is proportional to the longest text.
    """
    use_small_batches(docs.sparkSession)
    score = F.arrow_udf(
        lambda texts: pa.array(model.probabilities(compute_feature_matrix(texts))),
        "double",
    )
    return docs.withColumn("score", score(text_bytes(text_column))).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    matrix = compute_feature_matrix(texts)
    return to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
