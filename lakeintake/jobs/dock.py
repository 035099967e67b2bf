"""Jobs that validate and profile files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import (
    drift,
    framing,
    manifests,
    portions,
    profiling,
    records,
    snapshots,
)
from lakeintake.operators.fixed_length import FixedField, parse_fixed_length_records
from lakeintake.plans import summaries
from lakeintake.runtime import store, new_temp_path
from lakeintake.schemas import LINE_KEY_COLUMNS
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.tables import Catalog, read_table, read_seed_table

POSTING_FIELDS = (
    FixedField("account_code", 10),
    FixedField("holder_name", 14),
    FixedField("posted_on", 8, "DATE"),
    FixedField("cents", 8, "INTEGER"),
)


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed line as ``good``, ``bad``, ``ugly`` or ``chaff``, with the reason and invalid fields."""
    classified = records.classify(
        _read_landed_lines(spark, data_dir), read_table(spark, data_dir, "cat_fields")
    )
    return classified.select(
        *LINE_KEY_COLUMNS, "record_class", "reason", "unfit_fields"
    )


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim values and convert null markers to nulls using each entity's rules."""
    return records.clean_records(
        _read_landed_lines(spark, data_dir),
        read_table(spark, data_dir, "cat_properties"),
    )


def field_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that violate their entity's type, length and character rules."""
    catalog = Catalog.from_folder(spark, data_dir)
    return records.count_rule_violations(
        _read_landed_lines(spark, data_dir), catalog.fields, catalog.properties
    )


def fixed_length_scan(
    spark: SparkSession,
    data_dir: str,
    record_bytes: int = 40,
    fields: tuple[FixedField, ...] = POSTING_FIELDS,
    suffix: str = ".dat",
) -> DataFrame:
    """Parse blocks of fixed-length records into typed fields by byte width."""
    blocks = _read_landed_lines(spark, data_dir).where(
        F.col("file_name").endswith(suffix)
    )
    return parse_fixed_length_records(blocks, "line_text", record_bytes, fields)


def strip_header_trailer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split off each file's header and trailer, write its body to ``part=body`` and validate the header."""
    properties = read_table(spark, data_dir, "cat_properties")
    output_path = out_dir or new_temp_path(spark, "parts")
    parts = framing.split_parts(_read_landed_lines(spark, data_dir), properties)
    parts.write.parquet(output_path, partitionBy="part")
    return framing.summarize_parts(
        PARQUET.read(spark, output_path, parts.schema), properties
    ).drop("trailer_ok")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each delivery's files using its manifests and report missing and unlisted files."""
    return manifests.compute_file_states(_read_landed_lines(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's record count with the expected count in its manifests."""
    return manifests.reconcile_record_counts(
        _read_landed_lines(spark, data_dir),
        read_table(spark, data_dir, "cat_properties"),
    )


def reconcile_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's record count with its trailer count to detect truncated files."""
    return manifests.reconcile_trailers(_read_landed_lines(spark, data_dir))


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the files whose header differs from their entity's fields, and list added and dropped columns."""
    history = read_seed_table(spark, data_dir, "schema_history")
    return drift.detect(
        _read_landed_lines(spark, data_dir),
        read_table(spark, data_dir, "cat_fields"),
        history=history,
    )


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that each snapshot delivery inserts, updates and deletes."""
    return snapshots.diff_snapshots(
        _read_landed_lines(spark, data_dir), read_table(spark, data_dir, "cat_fields")
    )


def profile_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write null counts, distinct counts, min/max values and lengths per field and delivery."""
    lines = records.filter_data_lines(_read_landed_lines(spark, data_dir))
    fields = read_table(spark, data_dir, "cat_fields")
    profiles = portions.apply_per_delivery(
        lines,
        lambda batch: profiling.field_profiles(records.field_values(batch, fields)),
    )
    return store(profiles, out_dir or new_temp_path(spark, "profiles"))


def profile_top_values(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """List the most frequent values of every landed field."""
    return profiling.get_top_values(_read_field_values(spark, data_dir), limit)


def profile_distinct_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the landed deliveries, then estimate each field's distinct count from all stored summaries."""
    output_path = out_dir or new_temp_path(spark, "summaries")
    summaries.add_summaries(
        _read_landed_lines(spark, data_dir),
        read_table(spark, data_dir, "cat_fields"),
        output_path,
    )
    return summaries.estimate_distinct_values(spark, output_path)


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of every numeric landed field."""
    return profiling.quantiles(_read_field_values(spark, data_dir))


def profile_distribution_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build sketches of each delivery's numeric fields and measure distribution drift from earlier deliveries."""
    return summaries.compute_distribution_drift(
        spark, _write_sketches(spark, data_dir, out_dir)
    )


def profile_range_quantiles(
    spark: SparkSession,
    data_dir: str,
    shares: tuple[float, ...] = (0.05, 0.5, 0.95),
    first_key: str = "",
    last_key: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build sketches of each delivery's numeric fields and merge them over a key range to estimate quantiles."""
    return summaries.range_quantiles(
        spark, _write_sketches(spark, data_dir, out_dir), shares, first_key, last_key
    )


def profile_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 20,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a small, reproducible, unbiased sample of each delivery's records."""
    sample = profiling.sample(
        records.filter_record_lines(_read_landed_lines(spark, data_dir)), size, seed
    )
    return store(sample, out_dir or new_temp_path(spark, "samples"))


def _read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def _read_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.field_values(
        _read_landed_lines(spark, data_dir), read_table(spark, data_dir, "cat_fields")
    )


def _write_sketches(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    output_path = out_dir or new_temp_path(spark, "distributions")
    summaries.add_distributions(
        _read_landed_lines(spark, data_dir),
        read_table(spark, data_dir, "cat_fields"),
        output_path,
    )
    return output_path
