"""Load files from the dock (the landing zone).

All entities and deliveries are processed in a single Spark job rather than one job each: an
entity's rules and load status are represented as rows and joined to its lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import cast_to_spark_type
from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.functions.digests import line_digest
from lakeintake.functions.times import delivery_key_at
from lakeintake.operators import (
    drift,
    entity_rules,
    ledger,
    manifests,
    profiling,
    properties,
    records,
)
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest
from lakeintake.plans.standard_load import StandardLoad
from lakeintake.plans.switches import STEPS, LoadSwitches
from lakeintake.runtime import materialize, materialize_with_metric
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS, SCHEMAS
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.lake import RECORDS_SCHEMA, Lake, now_millis
from lakeintake.sources.sql_catalog import add_partitions
from lakeintake.sources.tables import Catalog

MONTH_PARTITION_COLUMNS = ["entity_nid", "load_month"]
MONTHLY_SCHEMA = SCHEMAS["landed_lines"] + ", load_month string"

_CLASSIFIED_SCHEMA = (
    SCHEMAS["landed_lines"]
    + ", record_class string, reason string, unfit_fields array<string>"
)
_SIDE_OUTPUT_SCHEMAS = {
    "archive": _CLASSIFIED_SCHEMA,
    "quarantine": _CLASSIFIED_SCHEMA,
    "profiles": profiling.PROFILE_SCHEMA,
}


def load_deliveries(
    lake: Lake,
    lines: DataFrame,
    switches: LoadSwitches = LoadSwitches(),
    text_format: TextFormat = QUOTED_CSV,
) -> str:
    """Run the standard load: validate, store valid records, quarantine the rest, archive, profile and update the ledger.

    A delivery is skipped if its lines, layout and rules are unchanged since its last load. Otherwise it
    fully overwrites its existing data. Side outputs are written where they are computed, under the returned
    run ID. They become visible once the run's work orders are finished; see ``read_side_output``.
    """
    run = _LineLoadRun(lake, switches, text_format)
    run.load(lines)
    return run.id


class _LineLoadRun(StandardLoad):
    """Standard load of text lines. Work orders and side outputs use the version's nid; records use the landing nid."""

    def __init__(
        self, lake: Lake, switches: LoadSwitches, text_format: TextFormat
    ) -> None:
        super().__init__(lake, lake.catalog(), switches, text_format.max_fields)
        self._format = text_format
        self._history = self._catalog.table("schema_history")

    def load(self, landed_lines: DataFrame) -> None:
        is_input_file = F.col("file_name").endswith(self._format.file_suffix)
        if self._switches.entity_rules:
            is_input_file |= F.col("file_name").endswith(manifests.MANIFEST_SUFFIX)
        lines = drift.resolve_entity_versions(
            landed_lines.where(is_input_file), self._history
        )
        validate = (
            self._judge_by_entity_rules if self._switches.entity_rules else self._judge
        )
        self.run(
            self._deliveries(lines),
            lambda pending: validate(
                lookup_join(lines, pending, DELIVERY_KEY_COLUMNS, "left_semi"), pending
            ),
        )

    def _deliveries(self, lines: DataFrame) -> DataFrame:
        """Return each delivery with its names, size, switches and a content digest prefixed by its data-line digest."""
        catalog = self._catalog
        is_data_file = F.col("file_name").endswith(self._format.file_suffix)
        digests = line_digest(is_data_file).alias("lines"), line_digest(
            ~is_data_file
        ).alias("manifests")
        deliveries = (
            lines.groupBy(*DELIVERY_KEY_COLUMNS)
            .agg(records.order_size(self._format), *digests)
            .join(
                entity_rules.compute_rule_digests(catalog, self._switches.entity_rules),
                "entity_nid",
                "left",
            )
            .join(catalog.named_entities("left"), "entity_nid", "left")
        )
        options = F.lit(
            repr((self._format, self._switches.table, self._switches.entity_rules))
        )
        content_digest = F.concat(
            "lines", F.md5(F.concat_ws("/", "manifests", "rules", *STEPS, options))
        )
        return self._switches.resolved(deliveries, catalog).withColumn(
            "content_digest", content_digest
        )

    def _judge(
        self, lines: DataFrame, pending: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the classified lines with their ``field_values`` and the work orders with their ``load_status``."""
        validated = records.classify(
            self._where("validation", lines, pending),
            self._catalog.fields,
            self._format,
        )
        unvalidated = records.accept_all(
            self._where("validation", lines, pending, is_on=False), self._format
        )
        field_values = F.when(
            F.col("record_class") != "chaff", self._format.values(F.col("line_text"))
        )
        classified = validated.unionByName(unvalidated).withColumn(
            "field_values", field_values
        )
        return classified, pending.withColumn("load_status", F.lit(ledger.FINISHED))

    def _judge_by_entity_rules(
        self, lines: DataFrame, pending: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``_judge``, but fail the deliveries from ``entity_rules.find_rejected_deliveries`` and drop their lines."""
        labeled_lines = materialize(
            entity_rules.label_file_parts(lines, self._catalog, self._format)
        )
        formats = materialize(
            entity_rules.resolve_entity_formats(self._catalog, pending, self._format)
        )
        rejected = entity_rules.find_rejected_deliveries(
            pending,
            self._where("validation", labeled_lines, pending),
            formats,
            self._catalog,
        )
        expected_counts = manifests.reconcile_record_counts(
            lines, self._catalog.properties, self._format
        )
        orders = pending.join(
            expected_counts.select(*DELIVERY_KEY_COLUMNS, "expected_count"),
            DELIVERY_KEY_COLUMNS,
        ).join(rejected, DELIVERY_KEY_COLUMNS, "left")
        orders = materialize(orders.fillna({"load_status": ledger.FINISHED}))
        accepted = orders.where(F.col("load_status") == ledger.FINISHED).select(
            *DELIVERY_KEY_COLUMNS, "validation"
        )
        labeled_lines = lookup_join(labeled_lines, accepted, DELIVERY_KEY_COLUMNS)
        return (
            entity_rules.validate_records(
                labeled_lines, F.col("validation"), formats, self._catalog, self._format
            ),
            orders,
        )

    def _store_records(
        self, valid_records: DataFrame, orders: DataFrame, any_reloaded: bool
    ) -> None:
        folder = self._lake.path("records")
        valid_records = drift.restore_landing_entities(
            valid_records, self._history
        ).withColumn("line_text", _malformed_line_text())
        PARQUET.write_partitions(
            valid_records.select(*LINE_KEY_COLUMNS, "field_values", "line_text"),
            folder,
            DELIVERY_KEY_COLUMNS,
        )
        if any_reloaded:
            partitions_to_truncate = self._partitions(
                orders, "good_count = 0 AND last_state IS NOT NULL"
            )
            PARQUET.empty_partitions(partitions_to_truncate, folder)
        if self._switches.distribution is not False:
            self._distribute(orders.where(F.col("load_status") == ledger.FINISHED))

    def _distribute(self, finished_orders: DataFrame) -> None:
        existing_partitions = self._lake.finished_deliveries(
            *DELIVERY_KEY_COLUMNS, "source_nid", "run_id"
        ).where("run_id IS NOT NULL")
        existing_partitions = self._partitions(
            self._switches.resolved(existing_partitions, self._catalog), "distribution"
        )
        new_partitions = self._partitions(
            finished_orders, "distribution AND good_count > 0"
        )
        add_partitions(
            self._switches.table,
            self._lake.path("records"),
            RECORDS_SCHEMA,
            new_partitions,
            existing_partitions,
        )

    def _partitions(self, orders: DataFrame, condition: str) -> DataFrame:
        return drift.restore_landing_entities(
            orders.where(condition).select(*DELIVERY_KEY_COLUMNS), self._history
        )

    def _where(
        self, step: str, df: DataFrame, orders: DataFrame, is_on: bool = True
    ) -> DataFrame:
        """Filter ``df`` to deliveries that have ``step`` enabled, or disabled if ``is_on`` is False."""
        if (switch := getattr(self._switches, step)) is not None:
            return df.where(F.lit(switch == is_on))
        return lookup_join(
            df, orders.where(F.col(step) == is_on), DELIVERY_KEY_COLUMNS, "left_semi"
        )

    def _place(self, output_name: str) -> str:
        return f"{self._lake.path(output_name)}/run_id={self.id}"


def read_side_output(lake: Lake, output_name: str) -> DataFrame:
    """Read the ``archive``, ``quarantine`` or ``profiles`` output of each delivery's latest finished standard load."""
    finished_runs = lake.finished_deliveries(*DELIVERY_KEY_COLUMNS, "run_id")
    side_output = PARQUET.read(
        lake.spark,
        lake.path(output_name),
        f"{_SIDE_OUTPUT_SCHEMAS[output_name]}, run_id string",
    )
    return lookup_join(
        side_output, finished_runs, finished_runs.columns, "left_semi"
    ).drop("run_id")


def build_typed_columns(catalog: Catalog, entity_nid: int) -> list[Column]:
    """Build column expressions that project ``field_values`` onto an entity's field names and types."""
    layout = catalog.fields.where(F.col("entity_nid") == entity_nid).orderBy(
        "field_position", "nid"
    )
    return [
        cast_to_spark_type(F.get("field_values", index), field.data_type).alias(
            field.sname
        )
        for index, field in enumerate(layout.select("sname", "data_type").collect())
    ]


def read_entity_rows(lake: Lake, entity_nid: int) -> DataFrame:
    """Read an entity's stored records as a typed DataFrame that includes ``delivery_key``."""
    entity_records = lake.records().where(F.col("entity_nid") == entity_nid)
    return entity_records.select(
        "delivery_key", *build_typed_columns(lake.catalog(), entity_nid)
    )


def store_records(
    lake: Lake, lines: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> None:
    """Parse record lines and write their values, overwriting existing partitions for the same deliveries.

    A malformed record has null ``field_values`` and retains its raw ``line_text`` instead.
    """
    line_text = F.col("line_text")
    parsed_columns = {
        "field_values": text_format.values(line_text),
        "line_text": _malformed_line_text(),
    }
    PARQUET.write_partitions(
        lines.select(*LINE_KEY_COLUMNS, line_text),
        lake.path("records"),
        DELIVERY_KEY_COLUMNS,
        derived=parsed_columns,
    )


def load_sources(
    lake: Lake,
    lines: DataFrame,
    sources: DataFrame,
    load_time: datetime,
    text_format: TextFormat = QUOTED_CSV,
) -> None:
    """Load the latest delivery for each entity in ``sources`` under a shared load time, without record validation.

    An entity whose header does not match its layout fails and writes no records; other entities are unaffected.
    """
    catalog = lake.catalog()
    start_millis = now_millis()
    shared_key = F.lit(delivery_key_at(load_time))
    history = catalog.table("schema_history")
    latest_deliveries = latest(
        records.count_records(lines, text_format), ["entity_nid"], ["delivery_key"]
    )
    latest_deliveries = drift.resolve_entity_versions(latest_deliveries, history)
    lines = drift.resolve_entity_versions(lines, history)
    headers = drift.check_header_layout(
        drift.headers(lines, text_format), catalog.fields, text_format
    )
    header_checks = headers.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.bool_and("matches_layout").alias("headers_match")
    )
    status = (
        F.when(F.isnull("delivery_key"), ledger.NO_DATA)
        .when(~F.col("headers_match"), ledger.FAILED_SCHEMA_CHANGE)
        .otherwise(ledger.FINISHED)
    )
    orders = materialize(
        catalog.named_entities()
        .join(sources.selectExpr("nid AS source_nid"), "source_nid", "left_semi")
        .join(
            latest_deliveries.join(header_checks, DELIVERY_KEY_COLUMNS, "left"),
            "entity_nid",
            "left",
        )
        .withColumns(
            {
                "load_status": status,
                "record_count": F.when(
                    status == ledger.FINISHED, F.col("record_count")
                ).otherwise(0),
                "info_message": F.when(
                    status == ledger.FAILED_SCHEMA_CHANGE,
                    ledger.HEADER_MISMATCH_MESSAGE,
                ),
            }
        )
    )
    accepted = orders.where(F.col("load_status") == ledger.FINISHED)
    accepted_lines = lookup_join(
        records.filter_record_lines(lines, text_format),
        accepted,
        DELIVERY_KEY_COLUMNS,
        "left_semi",
    )
    key_override = {"delivery_key": shared_key}
    partitions_to_truncate = (
        accepted.where("record_count = 0")
        .withColumns(key_override)
        .select(*DELIVERY_KEY_COLUMNS)
    )
    with lake.attempting(accepted.withColumns(key_override), start_millis):
        store_records(
            lake,
            drift.restore_landing_entities(
                accepted_lines.withColumns(key_override), history
            ),
            text_format,
        )
        PARQUET.empty_partitions(
            drift.restore_landing_entities(partitions_to_truncate, history),
            lake.path("records"),
        )
    lake.record(orders.withColumns(key_override), start_millis)


def redeliver(
    lines: DataFrame,
    settings: DataFrame,
    folder: str,
    text_format: TextFormat = QUOTED_CSV,
) -> None:
    """Merge deliveries, as if in key order, into the table in ``folder``, which is partitioned by entity and month.

    ``settings`` is the property table. Deliveries for incremental entities are appended; an existing
    delivery is skipped if its records are unchanged and fully replaced otherwise. For all other entities,
    the month's latest delivery overwrites the partition unless the partition already contains a later one.
    """
    spark = lines.sparkSession
    incoming_rows = records.filter_record_lines(lines, text_format).withColumn(
        "load_month", F.substring("delivery_key", 1, 6)
    )
    base_types = properties.pivot_properties(
        settings, "entity", base_type="entity.base.type"
    )
    incremental_entities = base_types.where("base_type = 'Incremental'")
    deliveries = materialize(
        incoming_rows.select(*MONTH_PARTITION_COLUMNS, "delivery_key")
        .distinct()
        .join(incremental_entities, "entity_nid", "left")
    )
    increments = deliveries.where("base_type IS NOT NULL").select(
        *MONTH_PARTITION_COLUMNS, "delivery_key"
    )
    snapshots = (
        deliveries.where("base_type IS NULL")
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(F.max("delivery_key").alias("delivery_key"))
    )
    target_table = PARQUET.read(spark, folder, MONTHLY_SCHEMA)
    latest_stored_keys = (
        lookup_join(target_table, deliveries, MONTH_PARTITION_COLUMNS, "left_semi")
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(F.max("delivery_key").alias("held_key"))
    )
    snapshots = materialize(
        snapshots.join(latest_stored_keys, MONTH_PARTITION_COLUMNS, "left").where(
            "held_key IS NULL OR held_key <= delivery_key"
        )
    )
    append_rows, overwrite_rows = (
        lookup_join(incoming_rows, delivery_keys, DELIVERY_KEY_COLUMNS, "left_semi")
        for delivery_keys in (increments, snapshots)
    )
    if not folders.exists(spark, folder):
        PARQUET.write_partitions(
            append_rows.unionByName(overwrite_rows), folder, MONTH_PARTITION_COLUMNS
        )
        return
    changed_increments, any_corrected = materialize_with_metric(
        _find_changed_increments(append_rows, target_table, increments),
        F.bool_or("is_held"),
    )
    append_rows = lookup_join(
        append_rows, changed_increments, DELIVERY_KEY_COLUMNS, "left_semi"
    )
    if any_corrected:
        partitions_to_rewrite = (
            changed_increments.where("is_held")
            .select(*MONTH_PARTITION_COLUMNS)
            .distinct()
        )
        unchanged_rows = materialize(
            lookup_join(
                lookup_join(
                    target_table,
                    partitions_to_rewrite,
                    MONTH_PARTITION_COLUMNS,
                    "left_semi",
                ),
                changed_increments,
                DELIVERY_KEY_COLUMNS,
                "left_anti",
            )
        )
        overwrite_rows = overwrite_rows.unionByName(unchanged_rows).unionByName(
            lookup_join(
                append_rows, partitions_to_rewrite, MONTH_PARTITION_COLUMNS, "left_semi"
            )
        )
        append_rows = lookup_join(
            append_rows, partitions_to_rewrite, MONTH_PARTITION_COLUMNS, "left_anti"
        )
    PARQUET.write_partitions(append_rows, folder, MONTH_PARTITION_COLUMNS, append=True)
    PARQUET.write_partitions(overwrite_rows, folder, MONTH_PARTITION_COLUMNS)


def _find_changed_increments(
    incoming_rows: DataFrame, target_table: DataFrame, increments: DataFrame
) -> DataFrame:
    """Return the ``increments`` that are new or differ from ``target_table``; ``is_held`` flags those already stored."""
    join_keys = increments.columns
    stored_digests = (
        lookup_join(target_table, increments, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(line_digest().alias("held"))
    )
    digests = (
        incoming_rows.groupBy(*join_keys)
        .agg(line_digest().alias("sent"))
        .join(stored_digests, join_keys, "left")
    )
    return digests.where("held IS DISTINCT FROM sent").selectExpr(
        *join_keys, "held IS NOT NULL AS is_held"
    )


def _malformed_line_text() -> Column:
    return F.when(F.isnull("field_values"), F.col("line_text"))
