"""Versioned tables. Each update writes new folders, so an interrupted update leaves the previous version readable."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeintake.operators import portions
from lakeintake.operators.ordering import latest
from lakeintake.sources import folders

_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class VersionedStore:
    """Named folders under ``root`` that are committed atomically. Concurrent writers are not supported.

    A version contains only the folders that it adds or replaces. It is committed by writing its manifest,
    which maps each folder to the version that last wrote it. Nothing is deleted.
    """

    spark: SparkSession
    root: str

    def current(self) -> dict[str, str]:
        """Return the path of each folder as of the latest committed version, in insertion order."""
        return {
            name: f"{self.root}/{version}/{name}"
            for name, version in self._contents().items()
        }

    @contextmanager
    def update(self, retired: Collection[str] = ()) -> Iterator[str]:
        """Yield a new version's path. On success, atomically commit its folders and unlist the ``retired`` ones."""
        versions = self._versions()
        version = f"v{int(versions[-1][1:]) + 1 if versions else 1:010d}"
        version_dir = f"{self.root}/{version}"
        manifest = {
            name: written_in
            for name, written_in in self._contents().items()
            if name not in retired
        }
        yield version_dir
        manifest.update(
            {
                name: version
                for name in folders.children(self.spark, version_dir)
                if name[0] not in "._"
            }
        )
        folders.write_json_file(self.spark, f"{version_dir}/{_MANIFEST_FILE}", manifest)

    def _versions(self) -> list[str]:
        return [
            name
            for name in folders.children(self.spark, self.root)
            if name.startswith("v")
        ]

    def _contents(self) -> dict[str, str]:
        for version in reversed(self._versions()):
            manifest = folders.read_json_file(
                self.spark, f"{self.root}/{version}/{_MANIFEST_FILE}"
            )
            if manifest is not None:
                return manifest
        return {}


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key: the row with the greatest ``order`` across all merges.

    Each merge writes a new layer, and reads deduplicate across layers to keep the latest row per key.
    Once the newer layers together reach the size of an older one, the next merge compacts them all into its
    own layer. The layer count stays logarithmic, and a row is rewritten only when the data around it doubles.
    """

    root: str
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """Read the columns in ``schema`` as of the last committed merge."""
        layers = VersionedStore(spark, self.root).current().values()
        if not layers:
            return spark.createDataFrame([], schema).limit(0)
        rows = spark.read.parquet(*layers)
        columns = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).names
        if len(layers) > 1:
            rows = latest(
                portions.repartition_by_key(rows, self.keys, rows.count()),
                self.keys,
                self.order,
            )
        return rows.select(*columns)

    def stored_rows(self, spark: SparkSession) -> int:
        """Count the rows in all layers, including superseded rows."""
        layers = VersionedStore(spark, self.root).current().values()
        return spark.read.parquet(*layers).count() if layers else 0

    def merge(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Upsert ``rows``, whose keys must not be null. Merges are idempotent and order-independent.

        If the keys are not skewed, pass ``row_count`` to size the shuffle partitions.
        """
        spark = rows.sparkSession
        store = VersionedStore(spark, self.root)
        layers = store.current()
        sizes = [folders.size(spark, path) for path in layers.values()]
        compaction_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        if to_compact := list(layers)[next(compaction_starts, len(layers)) :]:
            existing = spark.read.schema(rows.schema).parquet(
                *[layers[name] for name in to_compact]
            )
            rows = rows.unionByName(existing)
        if row_count is not None:
            rows = portions.repartition_by_key(
                rows, self.keys, row_count + (existing.count() if to_compact else 0)
            )
        with store.update(retired=to_compact) as version_dir:
            latest(rows, self.keys, self.order).write.parquet(
                f"{version_dir}/layer-{uuid.uuid4().hex}"
            )
