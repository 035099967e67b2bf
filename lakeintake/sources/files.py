"""Read and land files that match a glob pattern.

In a pattern, ``*`` matches any sequence of characters within one path segment and ``?`` matches one character.
Names may start with ``_`` or ``.``; only checksum files and temp files from incomplete copies are ignored.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.functions.text import (
    BYTE_ORDER_MARK,
    matches,
    regex_literal,
    remove_prefix,
)
from lakeintake.runtime import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    materialize_unless_small,
    new_temp_path,
)
from lakeintake.sources import file_tasks, folders

BLOCK_BYTES = 1024 * 1024
BLOCKS_PER_TASK = 128

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}
_FILE_SYSTEM_PATTERN = r"\A[^/]*(?://[^/]*)?"
_SIDECAR_FILE_PATTERN = r"\..*\.(?:crc|draft)\Z"
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def read_text(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the ``file_path`` and ``line_text`` of every LF-terminated line, unordered, decompressing as needed."""
    lines_df = _scan(spark, pattern, lineSep="\n")
    return lines_df.select(
        _file_path().alias("file_path"), F.col("value").alias("line_text")
    )


def read_numbered_lines(
    spark: SparkSession, pattern: str, terminator: str = "\n", charset: str = "UTF-8"
) -> DataFrame:
    """Read every line with its ``file_path``, 1-based ``line_no`` and ``byte_offset``.

    Large files are read as parallel splits. Lines are numbered within each split and then offset by
    the totals of the preceding splits, so the result does not depend on split boundaries.
    Invalid UTF-8 bytes are passed through unchanged so that validation can detect them.
    """
    terminator_bytes = len(terminator.encode(charset))
    # Materialize because splits and row positions are only stable within a single scan.
    lines_df = materialize(
        _scan(spark, pattern, lineSep=terminator, encoding=charset).selectExpr(
            "uri",
            "file_size",
            "split",
            "monotonically_increasing_id() AS position",
            "binary(value) AS content",
            f"octet_length(value) + {terminator_bytes} AS size",
        )
    )
    file_window = Window.partitionBy("uri")
    running_split_window = file_window.orderBy("split")
    # The reader strips a UTF-8 byte-order mark, so detect it from the bytes that no line accounts for.
    unaccounted_bytes = F.col("file_size") - F.sum("bytes").over(file_window)
    splits_df = (
        lines_df.groupBy("uri", "file_size", "split")
        .agg(
            F.count("*").alias("lines"),
            F.sum("size").alias("bytes"),
            F.min("position").alias("first_position"),
        )
        .select(
            "uri",
            "split",
            _file_path().alias("file_path"),
            (
                F.sum("lines").over(running_split_window)
                - F.expr("lines + first_position - 1")
            ).alias("line_shift"),
            (F.sum("bytes").over(running_split_window) - F.col("bytes")).alias(
                "bytes_before"
            ),
            (
                (unaccounted_bytes > 0) & ~F.col("uri").rlike(_COMPRESSED_FILE_PATTERN)
            ).alias("marked"),
        )
    )
    running_line_window = (
        Window.partitionBy("uri", "split")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    text = (
        F.col("content").cast("string")
        if charset == "UTF-8"
        else F.decode("content", charset)
    )
    return (
        lines_df.withColumn(
            "bytes_in_split", F.sum("size").over(running_line_window) - F.col("size")
        )
        .join(materialize_unless_small(splits_df), ["uri", "split"])
        .withColumn("line_no", F.col("position") + F.col("line_shift"))
        .select(
            "file_path",
            "line_no",
            F.expr(
                "bytes_before + bytes_in_split + if(marked AND line_no > 1, 3, 0) AS byte_offset"
            ),
            F.concat(
                F.when(F.expr("marked AND line_no = 1"), BYTE_ORDER_MARK).otherwise(""),
                text,
            ).alias("line_text"),
        )
    )


def read_dock(
    spark: SparkSession, pattern: str, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Read files at ``.../ENTITY_NID/DELIVERY_KEY/NAME`` as landed lines, stripping any byte-order mark."""
    lines_df = read_numbered_lines(
        spark, pattern, text_format.terminator, text_format.charset
    )
    text = F.col("line_text")
    text_without_bom = F.when(
        F.col("line_no") == 1, remove_prefix(text, BYTE_ORDER_MARK)
    ).otherwise(text)
    return lines_df.select(
        *parse_landing_path("file_path"), "line_no", text_without_bom.alias("line_text")
    )


def parse_landing_path(path: str) -> list[Column]:
    """Extract ``entity_nid``, ``delivery_key`` and ``file_name`` from the last three segments of column ``path``."""

    def get_segment_from_end(position: int) -> Column:
        return F.substring_index(F.substring_index(path, "/", -position), "/", 1)

    return [
        get_segment_from_end(3).try_cast("bigint").alias("entity_nid"),
        get_segment_from_end(2).alias("delivery_key"),
        get_segment_from_end(1).alias("file_name"),
    ]


def read_blocks(spark: SparkSession, pattern: str, record_bytes: int) -> DataFrame:
    """Read fixed-length record files in parallel as record-aligned ``(file_path, byte_offset, content)`` blocks."""
    blocks_df = read_file_blocks(
        spark, pattern, max(BLOCK_BYTES // record_bytes, 1) * record_bytes
    )
    return blocks_df.where("file_size > 0").drop("file_size")


def read_file_blocks(
    spark: SparkSession, pattern: str, length: int = BLOCK_BYTES
) -> DataFrame:
    """Read files as ``(file_path, file_size, byte_offset, content)`` blocks. An empty file yields one block."""
    files_df, total_bytes = materialize_with_metric(
        _list_matching_files(spark, pattern), F.sum("size")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (total_bytes or 0) // (length * BLOCKS_PER_TASK),
    )
    offsets_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {length})) AS byte_offset"
    )
    ranges_df = files_df.selectExpr(
        "source", "size AS file_size", offsets_expr, f"{length} AS length"
    ).repartition(num_partitions)
    schema = "source string, file_size bigint, byte_offset bigint, length int, content binary"
    path = F.regexp_replace("source", _FILE_SYSTEM_PATTERN, "").alias("file_path")
    return ranges_df.mapInArrow(file_tasks.read_ranges, schema).select(
        path, "file_size", "byte_offset", "content"
    )


def read_dock_blocks(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files at ``.../ENTITY_NID/DELIVERY_KEY/NAME`` as materialized raw byte blocks for feed parsing."""
    blocks_df = read_file_blocks(spark, pattern).select(
        *parse_landing_path("file_path"), "file_size", "byte_offset", "content"
    )
    return materialize(blocks_df)


def land_files(spark: SparkSession, pattern: str, destination: str) -> DataFrame:
    """Copy the matching files byte for byte, and return each ``landed_path`` with its size and SHA-256.

    Paths are preserved from the pattern's first wildcard segment onward. Executors stream the files,
    so file size is not limited by memory. Reruns are idempotent: they overwrite with the same bytes.
    """
    target = F.concat(F.lit(folders.qualify_path(spark, destination)), "varying_part")
    return _copy_listed_files(_list_matching_files(spark, pattern), target)


def _copy_listed_files(files_df: DataFrame, target: Column) -> DataFrame:
    copy_plan_df = _repartition_by_source(files_df).select(
        "source", target.alias("target")
    )
    landed_df = copy_plan_df.mapInArrow(
        file_tasks.copy_files,
        "source string, target string, byte_count bigint, sha256 string",
    )
    return materialize(
        landed_df.selectExpr("target AS landed_path", "byte_count", "sha256")
    )


def _repartition_by_source(paths_df: DataFrame) -> DataFrame:
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "source"
    )


def _list_matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``source``, ``size`` and ``varying_part`` (path after the static prefix) of each matching file.

    Executors expand the pattern one directory level at a time, so the listing is never collected on one node.
    """
    pattern = folders.qualify_path(spark, pattern)
    segments = pattern.split("/")
    static_prefix = _get_static_prefix(pattern)
    root = "/".join(static_prefix)
    paths_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("source"))
    for depth in range(len(static_prefix), len(segments)):
        if depth < len(segments) - 1 and not _WILDCARDS.keys() & set(segments[depth]):
            paths_df = paths_df.withColumn(
                "source", F.concat("source", F.lit(f"/{segments[depth]}"))
            )
            continue
        if depth > len(static_prefix):
            paths_df = _repartition_by_source(paths_df)
        name_regex = f"(?!{_SIDECAR_FILE_PATTERN})" + "".join(
            _WILDCARDS.get(char) or re.escape(char) for char in segments[depth]
        )
        expand_segment = partial(
            file_tasks.list_matches, name_regex, depth == len(segments) - 1
        )
        paths_df = paths_df.mapInArrow(expand_segment, "source string, size bigint")
    return paths_df.withColumn("varying_part", F.substr("source", F.lit(len(root) + 1)))


def _scan(spark: SparkSession, pattern: str, **options: str) -> DataFrame:
    """Read each line of the files matching ``pattern`` as ``value``, with its ``uri``, ``file_size`` and ``split``.

    Hadoop expands globs one directory at a time on the driver. To avoid that, everything from the first
    bare ``*`` directory down is listed recursively on the cluster and then filtered by the pattern.
    """

    def read_lines_recursively(root: str, name_glob: str) -> DataFrame:
        lines_df = spark.read.load(
            root + "/",
            "text",
            recursiveFileLookup=True,
            pathGlobFilter=name_glob,
            **options,
        )
        metadata_fields = ["file_path AS uri", "file_size", "file_block_start AS split"]
        return lines_df.selectExpr(
            *[f"_metadata.{field}" for field in metadata_fields], "value"
        )

    pattern = folders.qualify_path(spark, pattern)
    *parents, name_glob = _escape_glob(pattern).split("/")
    lines_df = read_lines_recursively(
        "/".join(takewhile(lambda parent: parent != "*", parents)), name_glob
    )
    if staging_dir := _copy_hidden_files(spark, pattern):
        prefix_depth = len(
            _get_static_prefix(re.sub(_FILE_SYSTEM_PATTERN, "", pattern))
        )
        visible_df = lines_df.where(
            ~_file_path().rlike(rf"(?s)\A(?:[^/]*/){{{prefix_depth},}}[._]")
        )
        original_uri = F.replace(
            F.substring_index("uri", staging_dir.rpartition("/")[2], -1),
            F.lit("/x"),
            F.lit("/"),
        )
        lines_df = visible_df.union(
            read_lines_recursively(_escape_glob(staging_dir), "*").withColumn(
                "uri", original_uri
            )
        )
    regex = "".join(
        _WILDCARDS.get(char) or regex_literal(char)
        for char in re.sub(_FILE_SYSTEM_PATTERN, "", pattern)
    )
    return lines_df.where(matches(_file_path(), regex))


def _copy_hidden_files(spark: SparkSession, pattern: str) -> str | None:
    """Stage readable copies of hidden matches, because Spark's readers skip names starting with ``_`` or ``.``.

    Returns the staging directory, if any. Copies keep their full paths, with each segment prefixed by ``x``.
    """
    if pattern.partition(":")[0] not in file_tasks.ARROW_SCHEMES:
        directory, _, name = _escape_glob(pattern).rpartition("/")
        if name[0] in "._*?" and folders.glob_exists(
            spark, f"{directory}/[._]{name if name[0] == '*' else name[1:]}"
        ):
            raise ValueError(
                f"Rename the matches of {pattern} that start with _ or .: they cannot be read there"
            )
        return None
    hidden_df, hidden_count = materialize_counted(
        _list_matching_files(spark, pattern).where(
            "size > 0 AND varying_part RLIKE '/[._]'"
        )
    )
    if not hidden_count:
        return None
    staging_dir = folders.qualify_path(spark, new_temp_path(spark, "unhidden"))
    _copy_listed_files(
        hidden_df,
        F.concat(
            F.lit(staging_dir),
            F.regexp_replace(
                F.regexp_replace("source", _FILE_SYSTEM_PATTERN, ""), "/", "/x"
            ),
        ),
    )
    return staging_dir


def _get_static_prefix(pattern: str) -> list[str]:
    """Return the directory segments of ``pattern`` that precede its first wildcard."""
    return list(
        takewhile(
            lambda segment: not _WILDCARDS.keys() & set(segment),
            pattern.split("/")[:-1],
        )
    )


def _escape_glob(pattern: str) -> str:
    return re.sub(r"([\[\]{}\\])", r"\\\1", pattern)


def _file_path() -> Column:
    """Decode the ``uri`` column to a plain path. Unlike in form encoding, a plus sign is not decoded as a space."""
    path = F.regexp_extract("uri", f"(?s){_FILE_SYSTEM_PATTERN}(.*)", 1)
    return F.when(
        F.col("uri").contains("%"),
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))),
    ).otherwise(path)
