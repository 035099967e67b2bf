"""Reports for users and downstream systems.

The destination must not already exist. Sorted reports are range-partitioned, so the sort order holds across files.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeintake.functions.times import to_epoch_millis
from lakeintake.operators import glossary, lineage, logs, rejects
from lakeintake.operators.duration_model import (
    DurationModel,
    mean_absolute_log_error,
    build_training_data,
)
from lakeintake.operators.metadata_sync import FIELD
from lakeintake.plans.catalog_updates import sync_metadata
from lakeintake.runtime import run_in_parallel, materialize, store
from lakeintake.sources import files, folders
from lakeintake.sources.formats import JSON_LINES, PARQUET
from lakeintake.sources.lake import RECEIVING, Lake
from lakeintake.sources.tables import Catalog, empty_table, is_lake, small_table

_log = logging.getLogger(__name__)


def write_lineage_report(
    catalog: Catalog, seeds: lineage.Seeds, destination: str
) -> DataFrame:
    """Write the upstream and downstream lineage of ``seeds``, sorted by parent field key."""
    return store(
        lineage.build_lineage_report(catalog, seeds).orderBy(
            "parent_field_key", "child_field_key"
        ),
        destination,
    )


def write_glossary(catalog: Catalog, category: str, destination: str) -> DataFrame:
    """Write the glossary term documents as JSON Lines and return them as stored."""
    documents = glossary.build_term_documents(catalog, category)
    JSON_LINES.writer(documents).save(destination)
    return JSON_LINES.read(documents.sparkSession, destination, documents.schema)


def refresh_glossary(
    lake: Lake, edits: DataFrame, category: str, destination: str
) -> DataFrame:
    """Commit a batch of field edits and return a diff of the terms ``added``, ``withdrawn`` or ``kept``.

    The original glossary is exported to ``destination/before``, and that of the committed catalog
    to ``destination/after``.
    """
    catalog = lake.catalog()
    before, _ = run_in_parallel(
        lake.spark,
        lambda: write_glossary(catalog, category, f"{destination}/before"),
        lambda: sync_metadata(lake, edits, FIELD),
    )
    return glossary.diff_terms(
        before, write_glossary(lake.catalog(), category, f"{destination}/after")
    )


def write_support_bundle(
    lines: DataFrame, error_time: datetime, destination: str
) -> DataFrame:
    """Write server log extracts in line order, partitioned by host and section."""
    extracts = materialize(logs.build_support_extracts(lines, error_time)).withColumn(
        "host", logs.host()
    )
    sorted_extracts = extracts.orderBy("host", "section", "file_path", "line_no")
    sorted_extracts.write.parquet(destination, partitionBy=["host", "section"])
    return PARQUET.read(lines.sparkSession, destination, extracts.schema)


def list_reject_reasons(
    spark: SparkSession, receiving_dir: str, deliveries: str = "*/*/*"
) -> DataFrame:
    """Return the distinct, sorted reject reasons logged for ``deliveries``, a ``source/entity/key`` glob.

    ``receiving_dir`` is the parent of the source directories, or a lake root. Names in paths may be percent-encoded.
    """
    if is_lake(spark, receiving_dir):
        receiving_dir = f"{receiving_dir}/{RECEIVING}"
        if not folders.exists(spark, receiving_dir):
            return rejects.get_distinct_reasons(
                empty_table(spark, "file_path string, line_text string")
            )
    return rejects.get_distinct_reasons(
        files.read_text(spark, f"{receiving_dir}/{deliveries}/{rejects.LOG_FILE_GLOB}")
    )


def train_duration_model(
    states: DataFrame, train_before: datetime, destination: str
) -> DataFrame:
    """Train a load duration model on work orders before ``train_before`` and return predictions for the rest.

    Write the ``model``, the ``predictions``, and the holdout ``errors`` of the model and baseline to ``destination``.
    """
    spark = states.sparkSession
    orders = materialize(build_training_data(states))
    is_training = F.col("load_time") < to_epoch_millis(train_before)
    training = orders.where(is_training)
    model, baseline = run_in_parallel(
        spark,
        lambda: DurationModel.fit(training),
        lambda: DurationModel.fit_line(training),
    )
    error_metrics = Observation()
    predicted = orders.where(~is_training).withColumn(
        "predicted_ms", model.predicted_ms()
    )
    predicted = predicted.observe(
        error_metrics,
        mean_absolute_log_error(F.col("predicted_ms")).alias("model_error"),
        mean_absolute_log_error(baseline.predicted_ms()).alias("baseline_error"),
    )
    predictions, _ = run_in_parallel(
        spark,
        lambda: store(
            predicted.select("order_id", "actual_ms", "predicted_ms"),
            f"{destination}/predictions",
        ),
        lambda: model.save(spark, f"{destination}/model"),
    )
    _log.info("Mean absolute log error of load durations: %s", error_metrics.get)
    store(
        small_table(
            spark, [error_metrics.get], "model_error double, baseline_error double"
        ),
        f"{destination}/errors",
    )
    return predictions
