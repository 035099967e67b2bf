"""Load raw files using per-entity settings, and register entities from their file headers."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeintake.functions.delimited import clean_value
from lakeintake.functions.digests import content_digest, row_hash
from lakeintake.functions.text import empty_as_null
from lakeintake.operators import catalog as cataloguing
from lakeintake.operators import entity_rules, feed_settings, ledger, records
from lakeintake.operators.feeds import FeedPipeline
from lakeintake.operators.file_rules import MISSING, PICKED
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.quoted_records import BODY
from lakeintake.operators.raw_lines import CHUNK_BYTES
from lakeintake.operators.type_inference import infer_types
from lakeintake.plans.catalog_updates import RegistrationConfig, resolve_source
from lakeintake.plans.dock_loads import build_typed_columns
from lakeintake.plans.standard_load import RecordValidator, StandardLoad
from lakeintake.plans.switches import (
    AS_CONFIGURED,
    STEPS,
    VALIDATION_ONLY,
    LoadSwitches,
)
from lakeintake.runtime import run_in_parallel, materialize, materialize_counted
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, FILE_KEY_COLUMNS, SCHEMAS
from lakeintake.sources import files
from lakeintake.sources.feed_store import TYPED_SCHEMA, FeedStore
from lakeintake.sources.formats import STORAGE_FORMATS
from lakeintake.sources.lake import Lake
from lakeintake.sources.sql_catalog import add_partitions
from lakeintake.sources.tables import Catalog, small_table

DEFAULT_FEED_SWITCHES = replace(AS_CONFIGURED, table="feed_records")
_FEEDS_FOLDER = "feeds"


def load_feeds(
    lake: Lake, blocks: DataFrame, switches: LoadSwitches = DEFAULT_FEED_SWITCHES
) -> None:
    """Run the standard load: select, decode, parse, validate and store raw files using each entity's settings.

    ``blocks`` is a table of numbered blocks, or the output of ``files.read_dock_blocks``. A delivery fails
    with an error message if a setting is invalid, its entity has no fields, a listed file is missing, or,
    with validation enabled, a header or trailer does not match its pattern. With validation disabled, records
    are rejected only if they cannot be parsed into their entity's fields. Distribution applies only to
    records stored as Parquet.
    """
    catalog = lake.catalog()
    settings = materialize(feed_settings.resolve_settings(catalog, blocks))

    def validate_records(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
        feeds = FeedPipeline(
            lookup_join(blocks, pending, DELIVERY_KEY_COLUMNS, "left_semi"), settings
        )
        layouts = records.get_entity_layouts(catalog.fields, pending, None)
        orders = materialize(_with_load_status(pending, feeds, settings, layouts))
        accepted = orders.where(F.col("load_status") == ledger.FINISHED).select(
            *DELIVERY_KEY_COLUMNS, "validation"
        )
        rules = settings.select("entity_nid", "record_regex")
        rules = materialize(
            rules.join(
                records.get_value_rules(catalog.properties), "entity_nid", "left"
            )
        )
        rows_with_rules = lookup_join(
            lookup_join(feeds.rows, accepted, DELIVERY_KEY_COLUMNS),
            rules,
            ["entity_nid"],
        )
        pattern_error = F.when(
            F.expr("validation AND regexp_instr(line_text, record_regex) = 0"),
            "pattern",
        )
        cleaned_values = F.transform(
            F.transform("field_values", records.trimmed), records.unless_marker
        )
        parsed = rows_with_rules.withColumns(
            {"flaw": F.coalesce("flaw", pattern_error), "field_values": cleaned_values}
        )
        return (
            entity_rules.classify_parsed_lines(
                _with_framing(parsed), layouts, F.lit(True), F.col("validation")
            ),
            orders,
        )

    _FeedLoadRun(lake, catalog, switches).load(
        blocks, settings, F.col("stored_format"), validate_records
    )


def onboard_from_headers(
    lake: Lake,
    blocks: DataFrame,
    source: str = "feeds",
    placement: RegistrationConfig = RegistrationConfig(),
) -> DataFrame:
    """Register and load entities whose fields are defined by a header but not yet cataloged; return their nids.

    Column names come from the entity's first file with a readable header. Types are inferred from all values
    in files with the same column names. Records are stored as Parquet with those types; other files and
    invalid records are quarantined. Entities missing from the catalog are added to ``source``. The catalog
    is committed last, so an interrupted run can be retried.
    """
    catalog = lake.catalog()
    settings = materialize(
        feed_settings.resolve_settings(catalog, blocks).join(
            catalog.fields, "entity_nid", "left_anti"
        )
    )
    feeds = FeedPipeline(blocks, settings.where("names_in_header"))
    headers = materialize(feeds.headers())
    entity_headers = headers.groupBy("entity_nid").agg(
        F.expr("min_by(header_names, (delivery_key, file_name)) header_names")
    )
    entity_headers, entity_count = materialize_counted(entity_headers)
    if not entity_count:
        return entity_headers.select("entity_nid")
    matching_files = lookup_join(
        headers, entity_headers, entity_headers.columns, "left_semi"
    ).select(*FILE_KEY_COLUMNS, F.size("header_names").alias("width"))
    field_count_error = F.when(
        records.width("field_values") != F.col("width"), "field_count"
    )
    reject_reason = F.coalesce(
        F.when(F.isnull("width"), "header"), "flaw", field_count_error
    )
    validated_columns = {
        "flaw": reject_reason,
        "field_values": F.transform("field_values", clean_value),
    }
    rows = lookup_join(
        feeds.rows, matching_files, FILE_KEY_COLUMNS, "left"
    ).withColumns(validated_columns)
    rows = materialize(
        _with_framing(
            rows.withColumn(
                "part", F.when(F.isnull("width"), BODY).otherwise(F.col("part"))
            )
        )
    )

    inferred_types = infer_types(rows.where("flaw IS NULL"), ["entity_nid"])
    additions = _build_catalog_rows(
        lake,
        catalog,
        entity_headers.join(inferred_types, "entity_nid", "left"),
        source,
        placement,
    )
    tables = cataloguing.append_catalog_rows(catalog, **additions)
    record_class = (
        F.when(F.isnotnull("framing"), "chaff")
        .when(F.isnotnull("flaw"), "bad")
        .otherwise("good")
    )
    classification_columns = {
        "record_class": record_class,
        "reason": F.coalesce("framing", "flaw"),
    }
    classification_columns["unfit_fields"] = F.array().cast("array<string>")

    def validate_records(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
        lines = lookup_join(
            rows, pending, DELIVERY_KEY_COLUMNS, "left_semi"
        ).withColumns(classification_columns)
        orders = pending.join(
            _get_delivery_expectations(feeds), DELIVERY_KEY_COLUMNS
        ).withColumn("load_status", F.lit(ledger.FINISHED))
        return (
            lines.select(
                *FILE_KEY_COLUMNS,
                "line_no",
                "line_text",
                *classification_columns,
                "field_values",
            ),
            orders,
        )

    run = _FeedLoadRun(
        lake,
        Catalog(lambda name: tables[name] if name in tables else catalog.table(name)),
        VALIDATION_ONLY,
    )
    onboarded_files = lookup_join(
        feeds.picked, entity_headers, ["entity_nid"], "left_semi"
    )
    run.load(
        lookup_join(blocks, onboarded_files, FILE_KEY_COLUMNS, "left_semi"),
        settings,
        F.lit("PARQUET"),
        validate_records,
    )
    lake.commit(additions)
    return entity_headers.select("entity_nid")


def get_feed_store(lake: Lake) -> FeedStore:
    """Return the store that holds the lake's feed records."""
    return FeedStore(lake.spark, lake.path(_FEEDS_FOLDER))


def feed_rows(lake: Lake, entity_nid: int) -> DataFrame:
    """Return an entity's loaded records as typed columns plus ``delivery_key``, regardless of storage format."""
    columns = build_typed_columns(lake.catalog(), entity_nid)
    stored = (
        get_feed_store(lake)
        .values(max(len(columns), 1))
        .where(F.col("entity_nid") == entity_nid)
    )
    return stored.select("delivery_key", *columns)


def read_quoted_text(
    spark: SparkSession,
    pattern: str,
    schema: str,
    delimiter: str = ",",
    stretch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read text files written by the lake, parallelizing within each file even if it has multiline values.

    Empty strings are read as null, as in all stored text. The job fails if a record's field count does not
    match ``schema``.
    """
    format_options = {
        "record.field.delimiter": delimiter,
        "record.record.terminator": r"\n",
        "record.max.byte.count": "999999999",
        "header.line.count": "0",
    }
    property_rows = [
        {"owner_nid": 0, "prop_scope": "entity", "prop_name": n, "prop_value": v}
        for n, v in format_options.items()
    ]
    catalog = Catalog(
        lambda name: small_table(
            spark, property_rows if name == "cat_properties" else [], SCHEMAS[name]
        )
    )
    settings = feed_settings.resolve_settings(
        catalog, spark.range(1).toDF("entity_nid")
    )
    key_columns = {
        "entity_nid": F.lit(0).cast("bigint"),
        "delivery_key": F.lit(""),
        "file_name": F.col("file_path"),
    }
    feeds = FeedPipeline(
        files.read_file_blocks(spark, pattern).withColumns(key_columns),
        settings,
        stretch_bytes,
    )
    if feeds.syntax.isEmpty():
        raise ValueError(f"{delimiter!r} cannot be a delimiter")
    columns = StructType.fromDDL(schema)
    malformed_error = F.raise_error(
        F.format_string("Line %d of %s is no proper record", "line_no", "file_name")
    )
    values = F.when(
        records.width("field_values") == len(columns), F.col("field_values")
    ).otherwise(malformed_error)
    # The explode prevents Spark from re-parsing the record for each output column.
    parsed = feeds.rows.where(F.col("part") == BODY).select(
        F.explode(F.array(values)).alias("values")
    )
    raw_values = (
        empty_as_null(F.get("values", index)) for index in range(len(columns))
    )
    return parsed.select(
        [
            value.cast(column.dataType).alias(column.name)
            for value, column in zip(raw_values, columns)
        ]
    )


class _FeedLoadRun(StandardLoad):
    """A standard load that writes records to the feed store in each entity's storage format."""

    _may_reject = True

    def load(
        self,
        blocks: DataFrame,
        settings: DataFrame,
        storage_format: Column,
        validator: RecordValidator,
    ) -> None:
        catalog = self._catalog
        formats = catalog.entities.select(
            F.col("nid").alias("entity_nid"), storage_format.alias("stored_format")
        )
        deliveries = (
            blocks.groupBy(*DELIVERY_KEY_COLUMNS)
            .agg(
                F.sum(F.length("content")).alias("order_size"),
                content_digest(row_hash(blocks)).alias("bytes"),
            )
            .join(
                settings.select("entity_nid", row_hash(settings).alias("settings")),
                "entity_nid",
            )
            .join(
                entity_rules.compute_rule_digests(catalog, with_properties=True),
                "entity_nid",
                "left",
            )
            .join(
                catalog.named_entities("left").join(formats, "entity_nid"),
                "entity_nid",
                "left",
            )
            .fillna({"stored_format": "PARQUET"})
            .withColumn("stored_in", F.lit(_FEEDS_FOLDER))
        )
        digest = F.md5(
            F.concat_ws("/", "bytes", "settings", "rules", "stored_format", *STEPS)
        )
        self.run(
            self._switches.resolved(deliveries, catalog).withColumn(
                "content_digest", digest
            ),
            validator,
        )

    def _store_records(
        self, valid_records: DataFrame, orders: DataFrame, any_reloaded: bool
    ) -> None:
        store = get_feed_store(self._lake)
        nonempty_orders = orders.where("good_count > 0")
        layouts = records.get_entity_layouts(
            self._catalog.fields, nonempty_orders, None
        ).select("entity_nid", "field_types")
        used_formats = {
            format_name
            for (format_name,) in nonempty_orders.select("stored_format")
            .distinct()
            .collect()
        }

        def write_format(format_name: str) -> None:
            format_orders = nonempty_orders.where(F.col("stored_format") == format_name)
            if format_name in used_formats:
                store.write(
                    lookup_join(
                        lookup_join(
                            valid_records,
                            format_orders,
                            DELIVERY_KEY_COLUMNS,
                            "left_semi",
                        ),
                        layouts,
                        ["entity_nid"],
                    ),
                    format_name,
                )
            if any_reloaded:
                store.empty(
                    orders.where("last_state IS NOT NULL").join(
                        format_orders, DELIVERY_KEY_COLUMNS, "left_anti"
                    ),
                    format_name,
                )

        run_in_parallel(
            store.spark,
            *[partial(write_format, format_name) for format_name in STORAGE_FORMATS],
        )
        if self._switches.distribution is not False:
            new_deliveries = nonempty_orders.where(
                "distribution AND stored_format = 'PARQUET'"
            ).select(*DELIVERY_KEY_COLUMNS)
            prior_deliveries = self._lake.finished_deliveries(
                *DELIVERY_KEY_COLUMNS, "source_nid", "stored_in"
            )
            prior_deliveries = self._switches.resolved(
                prior_deliveries.where(F.col("stored_in") == _FEEDS_FOLDER),
                self._catalog,
            )
            prior_deliveries = prior_deliveries.where("distribution").select(
                *DELIVERY_KEY_COLUMNS
            )
            add_partitions(
                self._switches.table,
                store.folder("PARQUET"),
                TYPED_SCHEMA,
                new_deliveries,
                prior_deliveries,
            )


def _with_framing(df: DataFrame) -> DataFrame:
    return df.withColumn("framing", F.nullif("part", F.lit(BODY)))


def _get_delivery_expectations(feeds: FeedPipeline) -> DataFrame:
    """Return each delivery's ``expected_count`` (if all selected files declare one) and first ``missing`` file."""
    is_selected = F.col("file_state") == PICKED
    all_counts_known = F.bool_and(~is_selected | F.isnotnull("expected_count"))
    return feeds.files.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.when(all_counts_known, F.sum("expected_count")).alias("expected_count"),
        F.min(F.when(F.col("file_state") == MISSING, F.col("file_name"))).alias(
            "missing"
        ),
    )


def _with_load_status(
    pending: DataFrame, feeds: FeedPipeline, settings: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Add ``expected_count``, ``load_status`` and ``info_message`` to each pending delivery."""
    entities = settings.select("entity_nid", "problem", "fixed_bytes").join(
        layouts, "entity_nid", "left"
    )
    checks = (
        feeds.framing_checks()
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(*[F.min(flag).alias(flag) for flag in ("header_ok", "trailer_ok")])
    )
    error_message = (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when(F.col("fixed_bytes") != "0", entity_rules.FIXED_LENGTH_MESSAGE)
        .when(F.isnull("field_count"), "The entity has no fields")
        .when(
            ~F.col("stored_format").isin(*STORAGE_FORMATS),
            F.expr("'There is no stored format ' || stored_format"),
        )
        .when(F.isnotnull("missing"), F.expr("'A listed file is missing: ' || missing"))
        .when(F.expr("validation AND NOT header_ok"), ledger.HEADER_MISMATCH_MESSAGE)
        .when(
            F.expr("validation AND NOT trailer_ok"),
            entity_rules.TRAILER_MISMATCH_MESSAGE,
        )
    )
    return (
        lookup_join(
            pending,
            entities.select("entity_nid", "problem", "fixed_bytes", "field_count"),
            ["entity_nid"],
        )
        .join(_get_delivery_expectations(feeds), DELIVERY_KEY_COLUMNS, "left")
        .join(checks, DELIVERY_KEY_COLUMNS, "left")
        .withColumn("info_message", error_message)
        .withColumn("load_status", ledger.status_from_error(F.col("info_message")))
    )


def _build_catalog_rows(
    lake: Lake,
    catalog: Catalog,
    entity_schemas: DataFrame,
    source: str,
    placement: RegistrationConfig,
) -> dict[str, DataFrame]:
    """Build catalog rows from ``header_names`` and ``field_types``. Empty or duplicate names become ``field_N``."""
    name_sql = "if(name = '' OR array_position(header_names, name) <= place, 'field_' || (place + 1), name)"
    columns = F.expr(
        f"transform(header_names, (name, place) -> ({name_sql}, coalesce(field_types[place], 'STRING')))"
    )
    entities = entity_schemas.withColumns(
        {
            "nid": F.col("entity_nid"),
            "columns": columns.cast(cataloguing.COLUMN_LIST_TYPE),
        }
    )
    additions = {"cat_fields": cataloguing.build_field_rows(catalog, entities)}
    new_entities, new_count = materialize_counted(
        entities.select("nid").join(catalog.entities, "nid", "left_anti")
    )
    if new_count:
        source_nid, new_source = resolve_source(
            lake.spark, catalog, source, "FILE_SOURCE", placement
        )
        named_entities = new_entities.selectExpr(
            "nid", "'entity_' || nid AS entity_name"
        )
        entities_with_source = named_entities.withColumns(
            {"source_name": F.lit(source), "source_nid": F.lit(source_nid)}
        )
        additions |= new_source | {
            "cat_entities": placement.for_entities(entities_with_source)
        }
    return additions
