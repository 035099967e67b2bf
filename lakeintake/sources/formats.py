"""Table storage formats and partitioned writes.

Spark's CSV defaults trim values, treat backslashes as escapes and truncate timestamps to
milliseconds. The options here preserve values, so text formats can be used in place of Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from lakeintake.functions.times import format_time_millis
from lakeintake.sources import folders
from lakeintake.sources.tables import empty_table, small_table

# Multiline text files are not splittable, so keep them small.
TEXT_ROWS_PER_FILE = 1_000_000
ROW_DELIMITERS = "\n\r\x01"
_PARTITION_BATCH_SIZE = 10_000
# Spark reads an empty field as its nullValue. Using Unicode noncharacters keeps quoted empty strings non-null.
_NULL_SENTINEL = "\uffffnull\uffff"


@dataclass(frozen=True)
class StorageFormat:
    """A Spark data source with its read and write options."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    when_reading: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        """The ``options`` merged with the ``when_reading`` overrides."""
        return {**self.options, **self.when_reading}

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured for this format."""
        return df.write.format(self.source).options(**self.options)

    def read(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> DataFrame:
        """Read ``path`` with ``schema``, or return an empty DataFrame if the path does not exist."""
        if not folders.exists(spark, path):
            return empty_table(spark, schema)
        return spark.read.load(path, self.source, schema, **self.read_options)

    def write_partitions(
        self,
        df: DataFrame,
        path: str,
        partition_cols: Sequence[str],
        append: bool = False,
        derived: Mapping[str, Column] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite, or ``append`` to, the partitions present in ``df``, leaving other partitions untouched.

        Rebalancing writes a small partition as a single file and splits a skewed one across many tasks.
        It can be skipped for evenly distributed data with few output partitions.
        ``derived`` columns are computed in order after the shuffle, so they do not increase the shuffle size.
        """
        spark = df.sparkSession
        df = (
            df.hint("rebalance", *partition_cols) if rebalance else df
        ).sortWithinPartitions(*partition_cols)
        for name, column in (derived or {}).items():
            df = df.withColumn(name, column)
        mode = "overwrite" if not append and folders.exists(spark, path) else "append"
        writer = self.writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(path, mode=mode, partitionBy=list(partition_cols))

    def empty_partitions(self, partitions_df: DataFrame, path: str) -> None:
        """Truncate the partitions listed in ``partitions_df`` in batches, skipping any that do not exist.

        Dynamic overwrite only replaces partitions it writes to, so each gets a marker file that readers ignore.
        """
        spark = partitions_df.sparkSession
        partition_cols = partitions_df.columns
        if not folders.exists(spark, path):
            return
        to_path_segment = (
            spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        )
        partition_exists = folders.make_exists_checker(spark, path)
        specs_df = (
            partitions_df.dropna()
            .select(
                [
                    partitions_df[name].cast("string").alias(name)
                    for name in partition_cols
                ]
            )
            .distinct()
        )
        existing_specs = (
            row.asDict()
            for row in specs_df.toLocalIterator()
            if partition_exists("/".join(map(to_path_segment, partition_cols, row)))
        )
        while batch := list(islice(existing_specs, _PARTITION_BATCH_SIZE)):
            markers_df = small_table(spark, batch, specs_df.schema.toDDL()).withColumn(
                "_marker", F.lit(None).cast("string")
            )
            repartitioned_df = markers_df.repartition(
                min(len(batch), spark.sparkContext.defaultParallelism)
            )
            _EMPTY_MARKER_FORMAT.write_partitions(
                repartitioned_df, path, partition_cols, rebalance=False
            )


def delimited_text(delimiter: str, quote_all: bool = False) -> StorageFormat:
    """Build a delimited UTF-8 text format that escapes quotes by doubling them.

    Nulls are written as empty fields, and empty strings are read back as null.
    """
    return StorageFormat(
        "csv",
        {
            "sep": delimiter,
            "quote": '"',
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "quoteAll": str(quote_all).lower(),
            "lineSep": "\n",
            "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "maxRecordsPerFile": str(TEXT_ROWS_PER_FILE),
        },
    )


PARQUET = StorageFormat("parquet")
QUOTED_TEXT = delimited_text(",", quote_all=True)
JSON_LINES = StorageFormat(
    "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
)
STORAGE_FORMATS = {
    "PARQUET": PARQUET,
    "TEXT_TAB_DELIMITED": delimited_text("\t"),
    "TEXT_CTRL_A": delimited_text("\x01"),
}
# A single null produces a zero-byte file, and the leading underscore hides it from Spark, Hive and Arrow.
_EMPTY_MARKER_FORMAT = StorageFormat(
    "csv", {"mapreduce.output.basename": "_emptied", "compression": "none"}
)


def get_table_format(name: str, num_columns: int) -> StorageFormat:
    """Return the format ``name`` configured for a loaded table with ``num_columns`` columns.

    Text files have a header. Null is an empty field, and an empty string is a quoted empty field. Because
    readers skip blank lines, a single-column table writes null as ``\\N`` and reads that string as null.
    """
    base_format = stored_format(name)
    if base_format is PARQUET:
        return base_format
    options = {**base_format.options, "header": "true", "mode": "FAILFAST"}
    if num_columns == 1:
        return StorageFormat(base_format.source, options | {"nullValue": "\\N"})
    return StorageFormat(base_format.source, options, {"nullValue": _NULL_SENTINEL})


def stored_format(name: str) -> StorageFormat:
    """Look up a storage format by its ``name`` in the catalog."""
    if name not in STORAGE_FORMATS:
        raise ValueError(
            f"Unknown stored format {name!r}; use one of {', '.join(STORAGE_FORMATS)}"
        )
    return STORAGE_FORMATS[name]


def drop_row_delimiters(df: DataFrame) -> DataFrame:
    """Remove LF, CR and U+0001 characters from all string columns."""
    string_cols = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.translate(df[name], ROW_DELIMITERS, "") for name in string_cols}
    )


def to_tsv_line(df: DataFrame) -> Column:
    """Format each row as an unquoted, tab-separated line. Tabs and line breaks in strings become spaces."""

    def format_column(name: str) -> Column:
        if isinstance(df.schema[name].dataType, TimestampNTZType):
            return format_time_millis(df[name])
        text = df[name].cast("string")
        return (
            F.translate(text, "\t\r\n", "   ")
            if isinstance(df.schema[name].dataType, StringType)
            else text
        )

    return F.array_join(F.array(*map(format_column, df.columns)), "\t", "")
