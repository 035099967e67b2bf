"""Handle schema drift during loads by versioning entities instead of merging their schemas.

When a delivery's header differs from the entity's current column names, the entity is renamed with the
delivery date as a suffix, and a new entity takes over its name, groups, properties and deliveries. The
``schema_history`` catalog table tracks the version each delivery was loaded into. Landed files and
stored records keep the nid of the first version, so a rename never moves data.

A late-arriving delivery is compared with the version in effect as of its key. If it also differs from that
version, it gets an interim version named after its date and version number, and the current version is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.operators import drift, ledger, records
from lakeintake.operators.catalog import (
    COLUMN_LIST_TYPE,
    inherit_entity_properties,
    inherit_field_metadata,
    append_catalog_rows,
    build_entity_rows,
    apply_renames,
)
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.type_inference import infer_types
from lakeintake.plans import reject_logs
from lakeintake.plans.dock_loads import store_records, build_typed_columns
from lakeintake.runtime import run_in_parallel, materialize, materialize_with_metric
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS, SCHEMAS
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.lake import Lake, new_run_id, now_millis
from lakeintake.sources.tables import Catalog, conform_to_schema

_HISTORY_TABLE = "schema_history"
_VERSION_KEY_COLUMNS = ["entity_nid", "schema_version"]


def load_evolving(
    lake: Lake, lines: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> None:
    """Load new or changed deliveries that have a parseable header, in delivery key order.

    All headers are checked first, so a delivery with schema drift is written once, directly to its version.
    The ledger still shows it as failed for the old version and finished for the new one. A redelivery
    with different lines keeps its version unless its header has also changed. A delivery that the
    standard load has already stored in its version is not rewritten. The types of added columns are
    inferred from the version's first delivery.
    """
    catalog = lake.catalog()
    start_millis = now_millis()
    metrics = F.expr("struct(count(*), any(is_late))")
    incoming, (pending_count, any_late) = materialize_with_metric(
        _find_pending_deliveries(catalog, lines, text_format), metrics
    )
    if pending_count:
        if any_late:
            incoming = incoming.drop("last").join(
                drift.with_last_loaded(incoming, catalog.table(_HISTORY_TABLE)),
                DELIVERY_KEY_COLUMNS,
            )
        metrics = F.expr(
            "struct(any(starts_version), any(before IS NOT NULL), any(was_finished))"
        )
        versioned = _assign_schema_versions(lake, catalog, incoming, text_format)
        pending, (any_drifted, any_redelivered, any_stored) = materialize_with_metric(
            versioned, metrics
        )

        def write_records() -> None:
            deliveries_to_write = pending.where("run_id IS NOT NULL")
            record_lines = lookup_join(
                records.filter_record_lines(lines, text_format),
                deliveries_to_write,
                DELIVERY_KEY_COLUMNS,
                "left_semi",
            )
            # Uncommitted versions do not yet have a nid for a running work order to reference.
            running_orders = deliveries_to_write.withColumn(
                "entity_nid", F.col("version_nid")
            )
            with lake.attempting(
                running_orders.join(catalog.named_entities("left"), "entity_nid"),
                start_millis,
            ):
                store_records(lake, record_lines, text_format)
                if any_redelivered or any_stored:
                    partitions_to_truncate = deliveries_to_write.where(
                        "record_count = 0"
                    ).select(*DELIVERY_KEY_COLUMNS)
                    PARQUET.empty_partitions(
                        partitions_to_truncate, lake.path("records")
                    )
                if any_stored:
                    overwritten_deliveries = deliveries_to_write.where(
                        "was_finished"
                    ).selectExpr("current_nid AS entity_nid", "delivery_key")
                    reject_logs.truncate_all_logs(lake, overwritten_deliveries)

        def build_catalog_updates() -> (
            tuple[dict[str, DataFrame], dict[str, DataFrame]]
        ):
            appends, overwrites = (
                _build_version_updates(catalog, pending, lines, text_format)
                if any_drifted
                else ({}, {})
            )
            new_history = conform_to_schema(
                appends.pop(_HISTORY_TABLE, pending), SCHEMAS[_HISTORY_TABLE]
            )
            if not any_redelivered:
                return appends | {_HISTORY_TABLE: new_history}, overwrites
            unchanged_history = catalog.table(_HISTORY_TABLE).join(
                pending, DELIVERY_KEY_COLUMNS, "left_anti"
            )
            return appends, overwrites | {
                _HISTORY_TABLE: unchanged_history.union(new_history)
            }

        _, (appends, overwrites) = run_in_parallel(
            lake.spark, write_records, build_catalog_updates
        )
        catalog = lake.commit(appends, **overwrites)
    # A run interrupted after its commit leaves work orders missing from the ledger; the next run backfills them.
    recorded_runs = (
        lake.ledger()
        .where(F.col("load_status") == ledger.FINISHED)
        .select("run_id")
        .distinct()
    )
    unrecorded_history = lookup_join(
        catalog.table(_HISTORY_TABLE).dropna(subset="run_id"),
        recorded_runs,
        ["run_id"],
        "left_anti",
    )
    if pending_count or not unrecorded_history.isEmpty():
        lake.record(_build_work_orders(catalog, unrecorded_history), start_millis)


def get_loaded_versions(catalog: Catalog) -> DataFrame:
    """Return every loaded delivery with its ``schema_version`` and that version's current ``table_name``."""
    table_names = catalog.entities.selectExpr(
        "nid AS version_nid", "sname AS table_name"
    )
    return catalog.table(_HISTORY_TABLE).join(table_names, "version_nid")


def read_version_rows(lake: Lake, version_nid: int) -> DataFrame:
    """Read the records of one entity version using that version's schema."""
    catalog = lake.catalog()
    deliveries = catalog.table(_HISTORY_TABLE).where(
        F.col("version_nid") == version_nid
    )
    version_records = lookup_join(
        lake.records(), deliveries, DELIVERY_KEY_COLUMNS, "left_semi"
    )
    return version_records.select(
        "delivery_key", *build_typed_columns(catalog, version_nid)
    )


def read_all_versions(lake: Lake, entities: DataFrame) -> DataFrame:
    """Read all versions of each ``entity_nid`` in ``entities``, aligning ``field_values`` to its latest schema.

    Only records with one value per column of their own version are included. Duplicate column names are
    matched in order. Columns missing from a record's version are null and counted in ``absent_count``.
    """
    history = lake.catalog().table(_HISTORY_TABLE)
    history = history.join(
        drift.restore_landing_entities(entities.select("entity_nid"), history),
        "entity_nid",
        "left_semi",
    )
    deliveries = history.select(*DELIVERY_KEY_COLUMNS, "schema_version").join(
        _map_latest_column_positions(history), _VERSION_KEY_COLUMNS
    )
    return (
        lookup_join(lake.records(), deliveries, DELIVERY_KEY_COLUMNS)
        .where(records.width("field_values") == F.col("width"))
        .selectExpr(
            *LINE_KEY_COLUMNS,
            "schema_version",
            "transform(places, place -> field_values[place]) AS field_values",
            "size(places) - size(array_compact(places)) AS absent_count",
        )
    )


def _map_latest_column_positions(history: DataFrame) -> DataFrame:
    """Return each version's ``width`` and its indexes (``places``) for the entity's latest columns, null where missing."""
    versions = materialize(
        history.select(*_VERSION_KEY_COLUMNS, "header_names").distinct()
    )
    column_names = versions.select(
        *_VERSION_KEY_COLUMNS, F.posexplode("header_names").alias("place", "name")
    )
    occurrence = F.row_number().over(
        Window.partitionBy(*_VERSION_KEY_COLUMNS, "name").orderBy("place")
    )
    columns = column_names.select(
        *_VERSION_KEY_COLUMNS,
        "place",
        F.struct("name", occurrence.alias("occurrence")).alias("column"),
    )
    latest_versions = history.groupBy("entity_nid").agg(
        F.max_by("schema_version", "delivery_key").alias("schema_version")
    )
    target_columns = columns.join(
        latest_versions, _VERSION_KEY_COLUMNS, "left_semi"
    ).selectExpr("entity_nid", "column", "place AS wanted_place")
    return (
        versions.select(*_VERSION_KEY_COLUMNS, F.size("header_names").alias("width"))
        .join(target_columns, "entity_nid")
        .join(columns, [*_VERSION_KEY_COLUMNS, "column"], "left")
        .groupBy(*_VERSION_KEY_COLUMNS, "width")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(wanted_place, place))).place AS places"
            )
        )
    )


def _find_pending_deliveries(
    catalog: Catalog, lines: DataFrame, text_format: TextFormat
) -> DataFrame:
    """Return new or changed deliveries with their existing history row (``before``) and their entity's latest (``last``)."""
    history_entries = catalog.table(_HISTORY_TABLE).select(
        *DELIVERY_KEY_COLUMNS, F.struct("*").alias("before")
    )
    entity_summaries = history_entries.groupBy("entity_nid").agg(
        F.max_by("before", "delivery_key").alias("last"),
        F.max("before.schema_version").alias("version_count"),
    )
    return (
        drift.get_delivery_headers(lines, text_format)
        .join(records.count_records(lines, text_format), DELIVERY_KEY_COLUMNS)
        .join(history_entries, DELIVERY_KEY_COLUMNS, "left")
        .where("before.content_digest IS DISTINCT FROM content_digest")
        .join(
            catalog.entities.selectExpr("nid AS entity_nid").join(
                entity_summaries, "entity_nid", "left"
            ),
            "entity_nid",
        )
        .fillna({"version_count": 1})
        .withColumn(
            "is_late", F.expr("coalesce(delivery_key < last.delivery_key, false)")
        )
        .withColumn("newest_nid", F.coalesce("last.version_nid", "entity_nid"))
    )


def _assign_schema_versions(
    lake: Lake, catalog: Catalog, pending: DataFrame, text_format: TextFormat
) -> DataFrame:
    """Assign each pending delivery a ``schema_version``, a ``starts_version`` flag and, unless already stored, a ``run_id``."""
    effective_version_columns = {
        "current_version": F.expr("coalesce(last.schema_version, 1)"),
        "current_nid": F.coalesce("last.version_nid", "entity_nid"),
        "after_key": F.expr("coalesce(last.delivery_key, '')"),
    }
    pending = pending.withColumns(effective_version_columns)
    header_unchanged = F.expr("before.header_names <=> header_names")
    preserved_columns = [
        f"before.{name}"
        for name in ("schema_version", "version_nid", "reloaded", "refused_nids")
    ]
    same_version_deliveries = pending.where(header_unchanged).select(
        "*", *preserved_columns
    )
    header_checks = drift.check_header_layout(
        pending.where(~header_unchanged),
        catalog.fields,
        text_format,
        layout_of="current_nid",
    )
    # Catalog fields cannot have null names, so compare against the last loaded header when the version has one.
    header_checks = header_checks.withColumn(
        "matches_layout",
        F.expr("coalesce(header_names = last.header_names, matches_layout)"),
    )
    finished_deliveries = lake.finished_deliveries(
        *DELIVERY_KEY_COLUMNS, "content_digest"
    ).toDF("current_nid", "delivery_key", "held_digest")
    is_stored = F.expr(
        "version_nid = current_nid AND startswith(held_digest, content_digest)"
    )
    triggers_rename = F.expr("starts_version IS TRUE AND NOT is_late")
    return (
        drift.detect_schema_changes(materialize(header_checks))
        .withColumn(
            "version_before",
            F.expr(
                "if(follows_change, version_count + earlier_changes, current_version)"
            ),
        )
        .withColumns(
            {
                "schema_version": F.expr(
                    "int(if(reloaded, version_count + earlier_changes + 1, version_before))"
                ),
                "version_nid": F.expr(
                    "if(reloaded OR follows_change, NULL, current_nid)"
                ),
                "starts_version": F.col("reloaded"),
            }
        )
        .unionByName(same_version_deliveries, allowMissingColumns=True)
        .join(
            finished_deliveries.withColumn("was_finished", F.lit(True)),
            ["current_nid", "delivery_key"],
            "left",
        )
        .withColumn("run_id", F.when(is_stored, None).otherwise(new_run_id()))
        .withColumn(
            "rename_count",
            F.zeroifnull("before.rename_count") + triggers_rename.cast("int"),
        )
        .drop("last")
    )


def _build_version_updates(
    catalog: Catalog, pending: DataFrame, lines: DataFrame, text_format: TextFormat
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the catalog rows to append and the catalog tables to overwrite once ``pending`` is loaded."""
    first_deliveries = pending.where("starts_version").withColumn(
        "day", drift.delivery_day()
    )
    parsed_records = records.parse_records(
        lookup_join(
            lines,
            first_deliveries.select(*DELIVERY_KEY_COLUMNS, "header_names"),
            DELIVERY_KEY_COLUMNS,
        ),
        text_format,
    )
    inferred_types = infer_types(
        parsed_records.where(records.width("field_values") == F.size("header_names")),
        DELIVERY_KEY_COLUMNS,
    )
    columns = F.expr(
        "transform(header_names, (name, place) -> struct(coalesce(name, ''), field_types[place]))"
    )
    new_versions = (
        first_deliveries.join(inferred_types, DELIVERY_KEY_COLUMNS, "left")
        .join(catalog.entities.withColumnRenamed("nid", "newest_nid"), "newest_nid")
        .withColumn("columns", columns.cast(COLUMN_LIST_TYPE))
        .withColumn(
            "sname",
            F.expr("if(is_late, concat(sname, '_', day, '_v', schema_version), sname)"),
        )
    )
    entities, fields = build_entity_rows(catalog, new_versions)

    existing_versions = pending.selectExpr(
        "entity_nid", "current_version AS schema_version", "current_nid AS nid"
    )
    versions = entities.select(*_VERSION_KEY_COLUMNS, "nid").union(
        existing_versions.distinct()
    )
    previous_versions = versions.toDF("entity_nid", "version_before", "nid_before")
    previous_nids = F.expr(
        "array(if(reloaded, nid_before, NULL), if(was_finished, current_nid, NULL))"
    )
    mismatched_nids = F.array_distinct(F.array_compact(previous_nids))
    history_entries = (
        pending.join(versions, _VERSION_KEY_COLUMNS, "left")
        .join(previous_versions, previous_versions.columns[:2], "left")
        .withColumn(
            "refused_nids",
            F.when(F.isnull("version_nid"), mismatched_nids).otherwise(
                F.col("refused_nids")
            ),
        )
        .withColumn("version_nid", F.coalesce("version_nid", "nid"))
    )
    fields_with_metadata = inherit_field_metadata(catalog, entities, fields)
    appends = {
        "cat_fields": fields_with_metadata.withColumn(
            "data_type", F.coalesce("earlier_type", "data_type")
        ),
        "cat_properties": inherit_entity_properties(catalog, entities),
        _HISTORY_TABLE: history_entries,
    }
    superseded_versions = _build_dated_table_names(
        catalog, entities.where("NOT is_late")
    ).join(previous_versions, previous_versions.columns[:2])
    all_entities = append_catalog_rows(catalog, cat_entities=entities)["cat_entities"]
    return appends, {
        "cat_entities": apply_renames(
            all_entities, superseded_versions.withColumnRenamed("nid_before", "nid")
        )
    }


def _build_dated_table_names(catalog: Catalog, new_versions: DataFrame) -> DataFrame:
    """Build a date-suffixed ``final_name`` for each superseded version. Further changes on the same day get a sequence number."""
    entity_day_keys = ["entity_nid", "day"]
    history = (
        catalog.table(_HISTORY_TABLE)
        .where("rename_count > 0")
        .withColumn("day", drift.delivery_day())
    )
    rename_counts = history.groupBy(*entity_day_keys).agg(
        F.sum("rename_count").alias("earlier")
    )
    sequence_number = F.row_number().over(
        Window.partitionBy(*entity_day_keys).orderBy("delivery_key")
    ) + F.zeroifnull("earlier")
    numbered_versions = new_versions.join(
        rename_counts, entity_day_keys, "left"
    ).withColumn("number", sequence_number)
    name_expr = "concat_ws('_', sname, day, nullif(number, 1)) AS final_name"
    return numbered_versions.selectExpr("entity_nid", "version_before", name_expr)


def _build_work_orders(catalog: Catalog, history_entries: DataFrame) -> DataFrame:
    """Build work orders for each history entry: finished for its assigned version, failed for versions that rejected it."""
    failure_columns = {
        "load_status": F.lit(ledger.FAILED_SCHEMA_CHANGE),
        "record_count": F.lit(0),
        "info_message": F.lit(ledger.HEADER_MISMATCH_MESSAGE),
    }
    failed_orders = history_entries.drop("run_id", "content_digest").withColumn(
        "version_nid", F.explode("refused_nids")
    )
    finished_orders = history_entries.withColumn("load_status", F.lit(ledger.FINISHED))
    orders = finished_orders.unionByName(
        failed_orders.withColumns(failure_columns), allowMissingColumns=True
    )
    return orders.withColumn("entity_nid", F.col("version_nid")).join(
        catalog.named_entities("left"), "entity_nid"
    )
