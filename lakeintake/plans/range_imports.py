"""Incremental imports that track the covered ranges of a check column, so no range is fetched twice.

A target is a directory with a data subdirectory and a manifest for each run. The manifest records the
run's ranges and schema, and is written last to commit the run. If a run does not commit, the next one
reuses its number and overwrites its data. Ranges are half-open: ``(start, end]``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from decimal import Decimal
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeintake.functions.times import EPOCH, to_naive_utc, time_literal
from lakeintake.functions.widening import union_with_merged_schema
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET, StorageFormat
from lakeintake.sources.tables import small_table

RUN_COLUMN = "import_run"

# Bounds are stored as strings. None means the range is unbounded on that side.
Range = tuple[str | None, str | None]


def find_uncovered_ranges(
    requested: Range, covered: Iterable[Range], parse_bound: Callable[[str], Any]
) -> list[Range]:
    """Return the subranges of ``requested`` outside ``covered``, in order. Every covered range must have an end."""

    def sort_key(bound: str | None, unbounded_rank: int = -1) -> tuple:
        return (unbounded_rank,) if bound is None else (0, parse_bound(bound))

    (start, end), gaps = requested, []
    for low, high in sorted(covered, key=lambda bounds: sort_key(bounds[0])):
        if sort_key(low) >= sort_key(end, 1):
            break
        if sort_key(low) > sort_key(start):
            gaps.append((start, low))
        start = max(start, high, key=sort_key)
    return [*gaps, (start, end)] if sort_key(start) < sort_key(end, 1) else gaps


@dataclass(frozen=True)
class ImportRun:
    """A committed run's manifest: data directory, format, schema, ranges, and previous and current watermarks."""

    run_no: int
    folder: str
    stored_as: dict
    schema: dict
    replaces_all: bool = False
    check_column: str | None = None
    ranges: Sequence[Range] = field(default_factory=list)
    previous_mark: str | None = None
    current_mark: str | None = None


@dataclass(frozen=True)
class ImportTarget:
    """The dataset imported into ``destination``. Concurrent writers are not supported."""

    spark: SparkSession
    destination: str

    def runs(self) -> list[ImportRun]:
        """Return the committed runs not superseded by a full refresh, oldest first."""
        manifest_dir = f"{self.destination}/_runs"
        active_runs = []
        for name in reversed(
            [
                name
                for name in folders.children(self.spark, manifest_dir)
                if name.isdigit()
            ]
        ):
            active_runs.append(
                ImportRun(
                    **folders.read_json_file(self.spark, f"{manifest_dir}/{name}")
                )
            )
            if active_runs[-1].replaces_all:
                break
        return active_runs[::-1]

    def mark(self) -> str | None:
        """Return the high watermark: the greatest upper bound covered by any run."""
        return next(
            (run.current_mark for run in reversed(self.runs()) if run.ranges), None
        )

    def mark_beyond(
        self, table: DataFrame, check_column: str, bound: str | None
    ) -> str | None:
        """Return the watermark if it exceeds ``bound``, comparing by the data type of ``check_column``."""
        watermark = self.mark()
        exceeds_bound = watermark is not None and find_uncovered_ranges(
            (bound, watermark), [], _BoundCodec.of(table, check_column).value_of
        )
        return watermark if exceeds_bound else None

    def add_range(
        self,
        table: DataFrame,
        check_column: str,
        requested: Range,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        storage_format: StorageFormat = PARQUET,
    ) -> None:
        """Transform and append the rows in the uncovered parts of ``requested``, skipping null check values.

        An open-ended range is recorded only up to the maximum value written, as the table may grow during the import.
        """
        runs = self.runs()
        codec = _BoundCodec.of(table, check_column)
        if other_columns := {run.check_column for run in runs if run.ranges} - {
            check_column.lower()
        }:
            raise ValueError(
                f"{self.destination} is imported by {other_columns.pop()}; another check column needs another"
            )
        covered = [bounds for run in runs for bounds in run.ranges]
        gaps = find_uncovered_ranges(requested, covered, codec.value_of)
        if not gaps:
            return
        check_value = F.col(check_column)
        observation = Observation()
        new_rows = table.where(
            reduce(operator.or_, [codec.holds(check_value, gap) for gap in gaps])
        )
        run = self._store(
            transform(
                new_rows.observe(
                    observation, codec.as_text(F.max(check_value)).alias("greatest")
                )
            ),
            storage_format,
        )
        if gaps[-1][1] is None:
            start = gaps.pop()[0]
            max_value = observation.get["greatest"]
            gaps += (
                []
                if max_value is None
                else find_uncovered_ranges((start, max_value), [], codec.value_of)
            )
        if gaps:
            watermarks = {
                "previous_mark": codec.greatest_end(covered),
                "current_mark": codec.greatest_end(covered + gaps),
            }
            self.record(
                replace(
                    run, check_column=check_column.lower(), ranges=gaps, **watermarks
                )
            )

    def add(
        self,
        df: DataFrame,
        storage_format: StorageFormat = PARQUET,
        replaces_all: bool = False,
    ) -> None:
        """Append ``df``, or write it as a full refresh. Existing rows stay readable until this run commits."""
        self.record(self._store(df, storage_format, replaces_all))

    def record(self, run: ImportRun) -> None:
        """Commit a run by writing its manifest. Its data must already be stored."""
        folders.write_json_file(
            self.spark, f"{self.destination}/_runs/{run.run_no:010d}", asdict(run)
        )

    def rows(self) -> DataFrame:
        """Return all rows, unioned by column name with widened types, with the run number in ``import_run``."""
        dfs = []
        for (storage_format, schema, _), group in groupby(
            self.runs(), lambda r: (r.stored_as, r.schema, r.replaces_all)
        ):
            runs = list(group)
            paths = [f"{self.destination}/{run.folder}" for run in runs]
            reader = self.spark.read.format(storage_format["source"]).options(
                **storage_format["options"]
            )
            df = reader.schema(StructType.fromJson(schema)).load(paths)
            path_run_no = F.regexp_extract(
                df.metadataColumn("_metadata")["file_path"], "/run-([0-9]+)/[^/]*$", 1
            )
            dfs.append(
                df.select(
                    "*",
                    F.coalesce(
                        path_run_no.try_cast("int"), F.lit(runs[0].run_no)
                    ).alias(RUN_COLUMN),
                )
            )
        if not dfs:
            raise LookupError(f"Nothing has been imported into {self.destination} yet")
        return union_with_merged_schema(dfs)

    def _store(
        self, df: DataFrame, storage_format: StorageFormat, replaces_all: bool = False
    ) -> ImportRun:
        if RUN_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"The lake needs the column name {RUN_COLUMN} for itself, so rename it first"
            )
        runs = self.runs()
        run_no = runs[-1].run_no + 1 if runs else 1
        # Full refreshes alternate between two directories, so at most two snapshots are retained.
        standby_dir = "copy-b" if runs and runs[0].folder == "copy-a" else "copy-a"
        run = ImportRun(
            run_no,
            standby_dir if replaces_all else f"run-{run_no}",
            asdict(storage_format),
            df.schema.jsonValue(),
        )
        storage_format.writer(df).save(
            f"{self.destination}/{run.folder}", mode="overwrite"
        )
        return replace(run, replaces_all=replaces_all)


def import_range(
    table: DataFrame,
    columns: Sequence[str],
    check_column: str,
    destination: str,
    end: str,
    start: str | None = None,
) -> None:
    """Append ``columns`` of the rows with ``check_column`` in ``(start, end]``, skipping ranges already imported.

    ``start`` defaults to the current watermark. Columns may be aliased expressions and may differ
    between runs. Bounds on timezone-aware timestamps are interpreted in UTC.
    """
    target = ImportTarget(table.sparkSession, destination)
    requested = target.mark() if start is None else str(start), str(end)
    target.add_range(table, check_column, requested, lambda df: df.selectExpr(*columns))


def imported_ranges(spark: SparkSession, destination: str) -> DataFrame:
    """Return each imported range with its run's columns and the watermarks before and after that run."""
    ranges = [
        asdict(run)
        | {
            "range_start": start,
            "range_end": end,
            "columns": StructType.fromJson(run.schema).names,
        }
        for run in ImportTarget(spark, destination).runs()
        for start, end in run.ranges
    ]
    bounds_ddl = "range_start string, range_end string, previous_mark string, current_mark string"
    return small_table(
        spark, ranges, f"run_no int, {bounds_ddl}, columns array<string>"
    )


@dataclass(frozen=True)
class _BoundCodec:
    """Serializes, parses and compares range bounds according to the check column's data type."""

    kind: DataType

    @classmethod
    def of(cls, table: DataFrame, check_column: str) -> _BoundCodec:
        return cls(table.select(check_column).schema[0].dataType)

    def greatest_end(self, ranges: Iterable[Range]) -> str | None:
        return max((end for _, end in ranges), key=self.value_of, default=None)

    def value_of(self, bound: str) -> Decimal | datetime | str:
        if isinstance(self.kind, NumericType):
            return Decimal(bound)
        is_temporal = isinstance(self.kind, (DateType, TimestampType, TimestampNTZType))
        return to_naive_utc(datetime.fromisoformat(bound)) if is_temporal else bound

    def holds(self, value: Column, bounds: Range) -> Column:
        """Build a range predicate from literal comparisons, so it can be pushed down to a scan or database."""
        predicates = [
            compare(value, self._literal(b))
            for compare, b in zip((operator.gt, operator.le), bounds)
            if b is not None
        ]
        return reduce(operator.and_, predicates, value.isNotNull())

    def as_text(self, value: Column) -> Column:
        if isinstance(self.kind, TimestampType):
            value = F.timestamp_add(
                "MICROSECOND", F.unix_micros(value), time_literal(EPOCH)
            )
        return value.cast("string")

    def _literal(self, bound: str) -> Column:
        tz_suffix = "Z" if isinstance(self.kind, TimestampType) else ""
        return F.lit(f"{self.value_of(bound)}{tz_suffix}").cast(self.kind)
