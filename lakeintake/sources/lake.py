"""A data lake: a root directory containing a catalog, a ledger and the loaded data.

catalog/                                      versioned catalog tables
ledger/                                       append-only log of work order states
tables/SOURCE/ENTITY/lake_zone=good/          typed rows, partitioned by delivery_key
tables/SOURCE/ENTITY/lake_zone=quarantine/    rows with an invalid value or without a valid key
tables/SOURCE/ENTITY/lake_zone=archive/       all rows as received
table_schemas/SOURCE/ENTITY/                  schemas that typed rows were written with
packs/SOURCE/ENTITY/                          typed rows packed from many small deliveries, and their index
table_profiles/SOURCE/ENTITY/                 profiles of typed rows, partitioned by delivery_key
records/                                      landing zone records, partitioned by entity_nid and delivery_key
feeds/STORED_FORMAT/                          records from raw files, partitioned by entity_nid and delivery_key
archive/ quarantine/ profiles/                side outputs of landing zone loads, partitioned by run_id
receiving/SOURCE/ENTITY/KEY/log/              reject logs of landing zone loads
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeintake.functions.times import delivery_id, key_to_millis
from lakeintake.functions.widening import align_to_schema
from lakeintake.operators import joins, portions
from lakeintake.operators.ledger import (
    DATA_LOAD,
    FAILED,
    FINISHED,
    RUNNING,
    get_current_orders,
    format_failure_message,
)
from lakeintake.runtime import (
    fits_broadcast,
    run_in_parallel,
    materialize_counted,
    new_temp_path,
)
from lakeintake.schemas import SCHEMAS
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.packs import PackStore
from lakeintake.sources.tables import (
    CATALOG_FOLDER,
    LEDGER_FOLDER,
    SEED_METADATA_FILE,
    Catalog,
    conform_to_schema,
    read_seed_table,
    get_table_parts,
)
from lakeintake.sources.typed_tables import GOOD, TypedTable, add_delivery_key_field
from lakeintake.sources.versions import VersionedStore

RECEIVING = "receiving"
# Once a catalog table has this many parts, the next append compacts it into a single directory.
MAX_TABLE_PARTS = 64

LEDGER_SCHEMA = f"""{SCHEMAS["work_orders"]},
    delivery_key string, run_id string, content_digest string, stored_in string, schema_id string"""
RECORDS_SCHEMA = """
    file_name string, line_no bigint, line_text string, field_values array<string>,
    entity_nid bigint, delivery_key string"""

# Change detection columns: a new order state is recorded only if one of these differs from the latest state.
_STATE_EXPR = """struct(
    load_status, info_message, record_count, good_count, bad_count, ugly_count, chaff_count, run_id, content_digest,
    schema_id)"""
# Each delivery has one order, keyed by delivery key and entity nid (falling back to source and entity names).
_ORDER_ID_EXPR = "xxhash64(coalesce(string(entity_nid), to_json(array(source_name, entity_name))), delivery_key)"
_OUTCOME_COLUMNS = (
    "record_count",
    "good_count",
    "bad_count",
    "ugly_count",
    "chaff_count",
    "content_digest",
    "schema_id",
)


def now_millis() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def new_run_id() -> str:
    """Generate a unique ID for a load run."""
    return f"r{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root``. Catalog tables with no commits yet are read from ``seed_dir``, if given."""

    spark: SparkSession
    root: str
    seed_dir: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, seed_dir: str | None = None
    ) -> Lake:
        """Open the lake at ``root``, or create one in the cluster's shared temp directory.

        The first ``seed_dir`` is persisted and used as the default when the lake is reopened.
        """
        if seed_dir and not folders.exists(spark, seed_dir):
            raise FileNotFoundError(
                f"There is no folder {seed_dir} to take the catalog from"
            )
        root = folders.qualify_path(spark, root or new_temp_path(spark, "lake"))
        saved_seed_dir = folders.read_json_file(spark, f"{root}/{SEED_METADATA_FILE}")
        if seed_dir and folders.qualify_path(spark, seed_dir) == root:
            seed_dir = saved_seed_dir
        if seed_dir and not saved_seed_dir:
            folders.write_json_file(
                spark,
                f"{root}/{SEED_METADATA_FILE}",
                folders.qualify_path(spark, seed_dir),
            )
        return cls(spark, root, seed_dir or saved_seed_dir)

    def path(self, *segments: str) -> str:
        """Build a path under the lake root, escaping each segment."""
        return "/".join([self.root, *map(folders.folder_name, segments)])

    def catalog(self) -> Catalog:
        """Return a snapshot of the current catalog; later commits are not visible in it."""
        snapshot = self._catalog_versions.current()

        def read_table(name: str) -> DataFrame:
            if parts := get_table_parts(snapshot, name):
                return self.spark.read.schema(SCHEMAS[name]).parquet(*parts.values())
            return read_seed_table(self.spark, self.seed_dir, name)

        return Catalog(read_table)

    def commit(
        self, additions: Mapping[str, DataFrame] | None = None, **tables: DataFrame
    ) -> Catalog:
        """Atomically overwrite catalog ``tables`` and append ``additions`` to others, then return the new catalog."""
        snapshot = self._catalog_versions.current()
        parts = {
            name: conform_to_schema(df, SCHEMAS[name]) for name, df in tables.items()
        }
        for name, df in (additions or {}).items():
            if 0 < len(get_table_parts(snapshot, name)) < MAX_TABLE_PARTS:
                parts[f"{name}+{uuid.uuid4().hex}"] = conform_to_schema(
                    df, SCHEMAS[name]
                )
            else:
                parts[name] = (
                    self.catalog()
                    .table(name)
                    .union(conform_to_schema(df, SCHEMAS[name]))
                )
        replaced_parts = [
            part for name in parts for part in get_table_parts(snapshot, name)
        ]
        with self._catalog_versions.update(replaced_parts) as version_dir:
            run_in_parallel(
                self.spark,
                *[
                    partial(df.write.parquet, f"{version_dir}/{name}")
                    for name, df in parts.items()
                ],
            )
        return self.catalog()

    def ledger(self) -> DataFrame:
        """Read the full state history of all work orders."""
        return PARQUET.read(self.spark, self.path(LEDGER_FOLDER), LEDGER_SCHEMA)

    def finished_deliveries(self, *columns: str) -> DataFrame:
        """Return ``columns`` for the orders whose latest status is finished."""
        orders_df = get_current_orders(self.ledger(), "load_status", *columns)
        return orders_df.where(F.col("load_status") == FINISHED).select(*columns)

    def append_states(self, states_df: DataFrame) -> None:
        """Append states to the ledger. Their ``order_id`` and ``order_version`` must already be set."""
        conform_to_schema(states_df, LEDGER_SCHEMA).write.parquet(
            self.path(LEDGER_FOLDER), mode="append"
        )

    def changed(self, deliveries_df: DataFrame) -> DataFrame:
        """Return deliveries whose ``content_digest`` differs from their latest state, with ``last_state`` if any."""
        with_state_df = self._with_last_state(
            deliveries_df.withColumn("order_id", F.expr(_ORDER_ID_EXPR))
        )
        return with_state_df.where(
            "last_state.content_digest IS DISTINCT FROM content_digest"
        )

    @contextmanager
    def attempting(self, deliveries_df: DataFrame, start_time: int) -> Iterator[None]:
        """Record deliveries as running, then as failed if the block raises. The caller must mark them finished."""
        pending_df = deliveries_df.drop(*_OUTCOME_COLUMNS)
        self.record(pending_df.withColumn("load_status", F.lit(RUNNING)), start_time)
        try:
            yield
        except Exception as error:
            failure = {
                "load_status": FAILED,
                "info_message": format_failure_message(error),
                "record_count": 0,
            }
            self.record(
                pending_df.withColumns(
                    {name: F.lit(value) for name, value in failure.items()}
                ),
                start_time,
            )
            raise

    def record(self, deliveries_df: DataFrame, start_time: int) -> None:
        """Append a new state for each delivery's order, skipping orders whose state is unchanged.

        Record a delivery as finished only after its data has been written.
        """
        key = F.col("delivery_key")
        now = F.lit(now_millis())
        orders_df = conform_to_schema(deliveries_df, LEDGER_SCHEMA).withColumns(
            {
                "order_id": F.expr(_ORDER_ID_EXPR),
                "load_type": F.lit(DATA_LOAD),
                "delivery_id": delivery_id(
                    F.col("source_name"), F.col("entity_name"), key
                ),
                "load_time": F.coalesce("load_time", key_to_millis(key), now),
                "start_time": F.lit(start_time),
                "end_time": F.when(F.col("load_status") != RUNNING, now),
                "last_upd_time": now,
            }
        )
        changed_df = self._with_last_state(orders_df).where(
            f"last_state IS DISTINCT FROM {_STATE_EXPR}"
        )
        self.append_states(
            changed_df.withColumn(
                "order_version", F.expr("coalesce(last_version + 1, 0)")
            )
        )

    def entity_nid(self, source: str, entity: str) -> int | None:
        """Look up an entity's nid by name in the current catalog, or return None if there is no unique match."""
        entity_row = self.catalog().unique_entities(source, [entity]).first()
        return entity_row and entity_row.entity_nid

    def typed_table(self, source: str, entity: str, nid: int | None) -> TypedTable:
        """Return the typed table for entity ``nid``, or for an unregistered entity with these names."""
        return TypedTable.of(self.spark, self.root, source, entity, nid)

    def named_table(self, source: str, entity: str) -> TypedTable:
        """Return the ``typed_table`` of the entity that currently has these names."""
        has_claimed_tables = TypedTable.any_claimed(self.spark, self.root)
        return self.typed_table(
            source,
            entity,
            self.entity_nid(source, entity) if has_claimed_tables else None,
        )

    def stored_rows(
        self, table: TypedTable, schema: StructType | None = None, zone: str = GOOD
    ) -> DataFrame:
        """Read one zone of ``table``, whether its deliveries are stored in separate directories or in packs."""
        if not table.is_packed():
            return (
                table.read(schema, zone)
                if schema
                else table.read_all(self.ledger(), zone)
            )
        df = PackStore(table).rows(zone)
        return align_to_schema(df, add_delivery_key_field(schema)) if schema else df

    def table_rows(
        self,
        source: str,
        entity: str,
        schema: StructType | None = None,
        zone: str = GOOD,
    ) -> DataFrame:
        """Read an entity's typed rows with ``delivery_key`` and the columns of ``schema`` (default: all stored)."""
        df = self.stored_rows(self.named_table(source, entity), schema, zone)
        if zone == GOOD:
            return df
        return df.withColumn("delivery_key", F.substring_index("delivery_key", "-", 1))

    def records(self) -> DataFrame:
        """Read the records loaded from the landing zone."""
        return PARQUET.read(self.spark, self.path("records"), RECORDS_SCHEMA)

    def _with_last_state(self, orders_df: DataFrame) -> DataFrame:
        history_df = self.ledger()
        if folders.exists(self.spark, self.path(LEDGER_FOLDER)):
            if not fits_broadcast(orders_df):
                orders_df, order_count = materialize_counted(orders_df)
                if order_count > joins.MAX_BROADCAST_ROWS:
                    # Spark underestimates a narrow projection of a wide, well-compressed table and would broadcast it.
                    orders_df, history_df = portions.copartition_for_join(
                        orders_df,
                        history_df,
                        ["order_id"],
                        order_count + history_df.count(),
                    )
            history_df = history_df.join(orders_df, "order_id", "left_semi")
        latest_states_df = history_df.groupBy("order_id").agg(
            F.max("order_version").alias("last_version"),
            F.expr(f"max_by({_STATE_EXPR}, order_version) AS last_state"),
        )
        return orders_df.join(latest_states_df, "order_id", "left")

    @property
    def _catalog_versions(self) -> VersionedStore:
        return VersionedStore(self.spark, self.path(CATALOG_FOLDER))
