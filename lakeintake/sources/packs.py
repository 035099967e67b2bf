"""Compacts many small deliveries into a few shared files, with an index from delivery key to files.

data/SCHEMA/lake_batch=ID/lake_zone=ZONE/lake_pack=N/    one file in the table's format, sorted by delivery key
profiles/profiled_in=ID/                                 the profiles written by one load
index/                                                   one entry per delivery, stored as an ``UpsertTable``

A *batch* is a single write. Its deliveries are sorted by key and split into *packs* of the target
size; an oversized delivery gets several dedicated packs. Files are immutable. A delivery is replaced
atomically, across all zones and including its profile, by a single index commit that points its
entry at a newer batch.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeintake.functions.digests import column, row_hash
from lakeintake.functions.widening import (
    merge_schemas,
    align_to_schema,
    union_with_merged_schema,
)
from lakeintake.operators import portions
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import with_running_totals
from lakeintake.runtime import materialize, materialize_counted, materialize_with_metric
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.sql_catalog import identifier, register_table
from lakeintake.sources.tables import conform_to_schema, empty_table
from lakeintake.sources.typed_tables import (
    GOOD,
    TypedTable,
    add_delivery_key_field,
    schema_id,
)
from lakeintake.sources.versions import UpsertTable, VersionedStore

TARGET_BYTES = 256 * 1024 * 1024
# Row target per pack. A single task sorts each pack, and narrow rows take several times their size in memory.
TARGET_ROWS = 500_000
# ``loaded_in`` is the number of the run that loaded the delivery; ``stale_batches`` contain its superseded copies.
INDEX_SCHEMA = """
    delivery_key string, loaded_in int, record_count bigint, order_size bigint, content_digest string,
    profiled_in string, schema_id string, lake_batch string, batch_size bigint, first_pack bigint, pack_count bigint,
    stale_batches array<string>, revision bigint"""

# Index columns that describe a delivery independently of its storage location.
_DELIVERY_METADATA_COLUMNS = (
    "delivery_key",
    "loaded_in",
    "record_count",
    "order_size",
    "content_digest",
    "profiled_in",
)
_PACK_LOCATION_SCHEMA = (
    StructType()
    .add("lake_batch", "string")
    .add("lake_zone", "string")
    .add("lake_pack", "long")
)


@dataclass(frozen=True)
class PackingPolicy:
    """Controls when deliveries share files of about ``target_bytes`` (uncompressed) instead of having a folder each.

    A table is packed if its first load sets ``always`` or contains more than ``max_folders`` deliveries
    smaller than ``small_bytes``. A table that already has per-delivery folders rejects such a load.
    """

    always: bool = False
    target_bytes: int = TARGET_BYTES
    max_folders: int = 5_000
    small_bytes: int = 1024 * 1024

    def __post_init__(self) -> None:
        if self.target_bytes < 1:
            raise ValueError("A pack has room for at least one byte")


@dataclass(frozen=True)
class PackStore:
    """Storage for one entity's packed deliveries. Concurrent writers are not supported."""

    table: TypedTable

    def admit(self, schema: StructType) -> None:
        """Enable packing for a new table. Raises ``ValueError`` if rows of ``schema`` cannot be packed in it."""
        if conflicts := {name.lower() for name in schema.names} & set(
            _PACK_LOCATION_SCHEMA.names
        ):
            raise ValueError(
                f"The lake needs these column names for itself, so rename them first: {sorted(conflicts)}"
            )
        self.table.settle_packing()
        if not self.table.schemas():
            self.table.register(schema)

    def index(self) -> DataFrame:
        """Return the current index entry for every delivery, including empty deliveries."""
        return self._index.read(self.table.spark, INDEX_SCHEMA)

    def unstored(self, deliveries: DataFrame) -> DataFrame:
        """Return deliveries that are new or whose ``content_digest`` changed. ``deliveries`` must be materialized."""
        join_keys = ["delivery_key", "content_digest"]
        return self._joined(
            deliveries, deliveries.count(), self.index(), join_keys, "left_anti"
        )

    def rows(self, zone: str = GOOD) -> DataFrame:
        """Read all rows in ``zone`` with their ``delivery_key``, matching columns by name and widening types."""
        index = self.index()
        schemas = self.table.schemas().values()
        packed = [
            self._rows_of(s, index).where(F.col("lake_zone") == zone).drop("lake_zone")
            for s in schemas
        ]
        keyless = (
            []
            if zone == GOOD
            else [self.table.keyless(schema, zone) for schema in schemas]
        )
        return align_to_schema(
            union_with_merged_schema([self._no_rows(), *packed, *keyless]),
            self._schema(),
        )

    def delivery(self, key: str, zone: str = GOOD) -> DataFrame:
        """Read one delivery's rows in ``zone`` using its own schema. Only its packs are listed and scanned."""
        spark = self.table.spark
        storage_format = self.table.stored_as()
        entry = (
            self.index()
            .where((F.col("delivery_key") == key) & (F.col("record_count") > 0))
            .first()
        )
        if entry is None:
            return self._no_rows()
        schema = add_delivery_key_field(self.table.schemas()[entry.schema_id])
        zone_path = f"{self._data(entry.schema_id)}/lake_batch={entry.lake_batch}/lake_zone={zone}"
        pack_paths = [
            f"{zone_path}/lake_pack={entry.first_pack + offset}"
            for offset in range(entry.pack_count)
        ]
        pack_paths = [path for path in pack_paths if folders.exists(spark, path)]
        if not pack_paths:
            return empty_table(spark, schema)
        pack_rows = spark.read.load(
            pack_paths, storage_format.source, schema, **storage_format.read_options
        )
        return pack_rows.where(F.col("delivery_key") == key)

    def profiles(self, schema: str) -> DataFrame:
        """Read the profiles of the current deliveries, selecting the columns in ``schema``."""
        stored = PARQUET.read(
            self.table.spark, self._folder("profiles"), f"{schema}, profiled_in string"
        )
        current = lookup_join(
            stored, self.index(), ["delivery_key", "profiled_in"], "left_semi"
        )
        return current.select(*stored.drop("profiled_in").columns)

    def relation(self) -> str:
        """Create a session view of the good rows and return its name. Later writes in this session refresh it."""
        spark = self.table.spark
        merged_schema = self._schema()
        scans = [
            f"SELECT {_build_widening_projection(StructType(), merged_schema)} WHERE false"
        ]
        layers = VersionedStore(spark, self._index.root).current().values()
        # A stale copy never becomes current again, so the index layers do not need to be deduplicated.
        stale_sql = " UNION ALL ".join(
            f"SELECT delivery_key, explode(stale_batches) AS lake_batch FROM {identifier('parquet', layer)}"
            for layer in layers
        )
        for name, schema in self.table.schemas().items():
            if batches := _list_nonempty_batches(
                self.index().where(F.col("schema_id") == name)
            ):
                table_name = f"{self._view}_{name}"
                scan_schema = StructType(
                    [*add_delivery_key_field(schema), *_PACK_LOCATION_SCHEMA]
                )
                register_table(
                    spark,
                    table_name,
                    self._data(name),
                    scan_schema,
                    self.table.stored_as(),
                    _PACK_LOCATION_SCHEMA.names,
                )
                spark.catalog.recoverPartitions(table_name)
                scans.append(
                    f"""SELECT {_build_widening_projection(add_delivery_key_field(schema), merged_schema)}
                    FROM {table_name} ANTI JOIN ({stale_sql}) USING (delivery_key, lake_batch)
                    WHERE lake_zone = '{GOOD}' AND lake_batch IN ({", ".join(map(repr, batches))})"""
                )
        spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {' UNION ALL '.join(scans)}")
        return self._view

    def store_profiles(self, profiles: DataFrame) -> str:
        """Write ``profiles`` and return their id. They become visible once the index has that id in ``profiled_in``."""
        batch_id = _new_batch_id()
        profiles.write.parquet(f"{self._folder('profiles')}/profiled_in={batch_id}")
        return batch_id

    def store(
        self, rows: DataFrame, deliveries: DataFrame, target_bytes: int = TARGET_BYTES
    ) -> None:
        """Overwrite each of ``deliveries`` with its matching ``rows``, which may be empty.

        ``rows`` must have ``delivery_key`` and ``lake_zone`` columns. ``deliveries`` must be materialized
        and have the index columns up to and including ``profiled_in``.
        """
        schema = rows.drop("delivery_key", "lake_zone").schema
        batch_id = _new_batch_id()
        previous = self.index().selectExpr(
            "delivery_key",
            "if(record_count > 0, array_append(stale_batches, lake_batch), stale_batches) AS stale_batches",
            "revision",
        )
        updates = {
            "schema_id": F.lit(schema_id(schema)),
            "lake_batch": F.lit(batch_id),
            "stale_batches": F.coalesce("stale_batches", F.array()),
            "revision": F.zeroifnull("revision") + 1,
        }
        entries = self._joined(
            _assign_packs(deliveries, target_bytes),
            deliveries.count(),
            previous,
            ["delivery_key"],
            "left",
        )
        totals = F.expr("struct(count(*), max(first_pack + pack_count))")
        entries, (n_entries, n_packs) = materialize_with_metric(
            conform_to_schema(entries.withColumns(updates), INDEX_SCHEMA), totals
        )
        pack_ranges = entries.selectExpr(
            "delivery_key", "(first_pack, pack_count) AS lake_pack"
        )
        salt = F.pmod(
            F.xxhash64(row_hash(rows), F.spark_partition_id()),
            F.col("lake_pack.pack_count"),
        )
        joined = lookup_join(rows, pack_ranges, ["delivery_key"], table_rows=n_entries)
        packed = joined.withColumn("lake_pack", F.col("lake_pack.first_pack") + salt)
        partition_columns = ["lake_zone", "lake_pack"]
        packed = packed.select(
            *map(column, schema.names), "delivery_key", *partition_columns
        )
        repartitioned = packed.repartitionById(
            n_packs or 1, F.col("lake_pack").cast("int")
        )
        sorted_rows = repartitioned.sortWithinPartitions(
            *partition_columns, "delivery_key"
        )
        batch_path = f"{self._data(schema_id(schema))}/lake_batch={batch_id}"
        self.table.stored_as().writer(sorted_rows).save(
            batch_path, partitionBy=partition_columns
        )
        self.table.register(schema)
        self._index.merge(entries, n_entries)
        if self.table.spark.catalog.tableExists(self._view):
            self.relation()

    def repack(self, policy: PackingPolicy = PackingPolicy()) -> None:
        """Compact batches that are mostly stale or fill less than half a pack into one batch per schema."""
        index = materialize(self.index().where("record_count > 0"))
        sizes = index.groupBy("schema_id", "lake_batch", "batch_size").agg(
            F.sum("order_size").alias("live")
        )
        candidates = sizes.where(
            f"2 * live < greatest(batch_size, {int(policy.target_bytes)})"
        ).collect()
        for name, schema in self.table.schemas().items():
            batches = [batch for batch in candidates if batch.schema_id == name]
            if len(batches) > 1 or any(
                2 * batch.live < batch.batch_size for batch in batches
            ):
                to_compact = index.where(
                    F.col("lake_batch").isin([batch.lake_batch for batch in batches])
                )
                self.store(
                    self._rows_of(schema, index, to_compact),
                    to_compact,
                    policy.target_bytes,
                )

    def unused_folders(self) -> list[str]:
        """List unreferenced batch and profile folders for a retention job, which must not run during a load."""
        spark, index = self.table.spark, self.index()
        live = {f"lake_batch={batch_id}" for batch_id in _list_nonempty_batches(index)}
        live |= {
            f"profiled_in={batch_id}"
            for (batch_id,) in index.select("profiled_in").distinct().collect()
        }
        roots = [
            *map(self._data, folders.children(spark, self._folder("data"))),
            self._folder("profiles"),
        ]
        return [
            f"{root}/{name}"
            for root in roots
            for name in folders.children(spark, root)
            if name not in live
        ]

    def _rows_of(
        self, schema: StructType, index: DataFrame, entries: DataFrame | None = None
    ) -> DataFrame:
        """Read current rows from the batches that ``entries`` reference, anti-joining only replaced deliveries."""
        scan_schema = StructType(
            [*add_delivery_key_field(schema), *_PACK_LOCATION_SCHEMA]
        )
        stored = self.table.stored_as().read(
            self.table.spark, self._data(schema_id(schema)), scan_schema
        )
        live = stored.where(
            F.col("lake_batch").isin(
                _list_nonempty_batches(index if entries is None else entries)
            )
        )
        stale, n_stale = materialize_counted(
            index.selectExpr("delivery_key", "explode(stale_batches) AS lake_batch")
        )
        current = lookup_join(
            live, stale, stale.columns, "left_anti", table_rows=n_stale
        )
        return current.select(
            *map(column, add_delivery_key_field(schema).names), "lake_zone"
        )

    def _joined(
        self,
        deliveries: DataFrame,
        count: int,
        entries: DataFrame,
        keys: list[str],
        how: str,
    ) -> DataFrame:
        """Join ``count`` deliveries to index ``entries``. An index with many rows is shuffled even if small on disk."""
        n_index_rows = self._index.stored_rows(self.table.spark)
        if n_index_rows > portions.ROWS_PER_TASK:
            deliveries, entries = portions.copartition_for_join(
                deliveries, entries, keys, count + n_index_rows
            )
        return deliveries.join(entries, keys, how)

    def _schema(self) -> StructType:
        return add_delivery_key_field(merge_schemas(self.table.schemas().values()))

    def _no_rows(self) -> DataFrame:
        return align_to_schema(
            self.table.spark.range(0).drop("id"), self._schema()
        ).limit(0)

    def _folder(self, name: str) -> str:
        return f"{self.table.folder('packs')}/{name}"

    def _data(self, schema_name: str) -> str:
        return f"{self._folder('data')}/{schema_name}"

    @property
    def _index(self) -> UpsertTable:
        return UpsertTable(self._folder("index"), ["delivery_key"], ["revision"])

    @property
    def _view(self) -> str:
        return f"default.packed_{hashlib.sha256(self._folder('data').encode()).hexdigest()[:16]}"


def _new_batch_id() -> str:
    return f"b{uuid.uuid4().hex}"


def _list_nonempty_batches(entries: DataFrame) -> list[str]:
    return [
        batch_id
        for (batch_id,) in entries.where("record_count > 0")
        .select("lake_batch")
        .distinct()
        .collect()
    ]


def _build_widening_projection(
    source_schema: StructType, target_schema: StructType
) -> str:
    """Build a SELECT list that widens ``source_schema`` to ``target_schema``, filling missing columns with NULL."""
    quoted = {name.lower(): identifier(name) for name in source_schema.names}
    return ", ".join(
        f"CAST({quoted.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) {identifier(field.name)}"
        for field in target_schema
    )


def _assign_packs(deliveries: DataFrame, target_bytes: int) -> DataFrame:
    """Assign a range of packs to each delivery.

    A small delivery goes to the pack containing its start offset, which keeps packs below twice the
    target size. Each row counts as at least ``target_bytes / TARGET_ROWS`` bytes.
    """
    size = F.greatest(
        "order_size", F.col("record_count") * math.ceil(target_bytes / TARGET_ROWS)
    )
    is_large = size > target_bytes
    sized = deliveries.select(
        *_DELIVERY_METADATA_COLUMNS,
        F.greatest(F.ceil(size / target_bytes), F.lit(1)).alias("pack_count"),
    )
    totals = with_running_totals(
        sized.withColumn("room", size),
        [],
        "delivery_key",
        block=F.substring("delivery_key", 1, 8),
        batch=F.col("order_size"),
        shared=F.when(is_large, 0).otherwise(size),
        own=F.when(is_large, F.col("pack_count")).otherwise(0),
    )
    dedicated_start = F.expr(
        f"shared_total div {int(target_bytes)} + 1 + own - pack_count"
    )
    first_pack = F.when(is_large, dedicated_start).otherwise(
        F.expr(f"(shared - room) div {int(target_bytes)}")
    )
    return totals.select(
        *sized.columns,
        F.col("batch_total").alias("batch_size"),
        first_pack.alias("first_pack"),
    )
