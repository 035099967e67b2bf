"""Read and write a lake's reject logs: ``receiving/SOURCE/ENTITY/KEY/log/log_NID_N.gz``.

Log file names include the entity's nid because entity names may be duplicated or missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import rejects
from lakeintake.operators.joins import lookup_join
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS
from lakeintake.sources import file_tasks, files, folders
from lakeintake.sources.lake import RECEIVING, Lake
from lakeintake.sources.tables import empty_table

LINES_PER_LOG = 200_000


def write(lake: Lake, rejected: DataFrame, orders: DataFrame) -> None:
    """Write the ``rejected`` lines of ``orders`` to reject logs, overwriting files with the same names.

    ``orders`` must include the delivery name columns and record counts.
    Large deliveries are split across multiple log files so that tasks can write them in parallel.
    """
    path = F.concat(
        "stem",
        F.pmod(F.xxhash64(*LINE_KEY_COLUMNS), "n_logs").cast("string"),
        F.lit(".gz"),
    )
    lines_with_path = lookup_join(
        rejected, _get_log_locations(lake, orders), DELIVERY_KEY_COLUMNS
    ).withColumn("path", path)
    sorted_lines = lines_with_path.repartition("path").sortWithinPartitions(
        "path", *LINE_KEY_COLUMNS
    )
    lines = sorted_lines.select(
        "path", rejects.format_reject_log_line().cast("binary").alias("line")
    )
    _execute_tasks(lines.mapInArrow(file_tasks.write_packed_lines, "path string"))


def truncate_stale_logs(lake: Lake, orders: DataFrame) -> None:
    """Truncate old logs of ``orders`` that ``write`` does not overwrite, including those under previous names."""
    locations = _get_log_locations(lake, orders)
    used_prefixes = (
        lake.ledger()
        .join(locations, DELIVERY_KEY_COLUMNS, "left_semi")
        .select(_log_path_prefix(lake))
        .distinct()
    )
    stale_logs = used_prefixes.join(locations, "stem", "left").select(
        "stem", F.zeroifnull("n_logs").alias("first")
    )
    _execute_tasks(stale_logs.mapInArrow(file_tasks.empty_packed_files, "path string"))


def truncate_all_logs(lake: Lake, deliveries: DataFrame) -> None:
    """Truncate all logs written by previous loads of ``deliveries``."""
    if folders.exists(lake.spark, lake.path(RECEIVING)):
        used_prefixes = (
            lake.ledger()
            .join(deliveries, DELIVERY_KEY_COLUMNS, "left_semi")
            .select(_log_path_prefix(lake), F.lit(0).alias("first"))
        )
        _execute_tasks(
            used_prefixes.distinct().mapInArrow(
                file_tasks.empty_packed_files, "path string"
            )
        )


def read(lake: Lake) -> DataFrame:
    """Return the ``entity_nid``, ``delivery_key`` and ``reason`` of every line in the lake's reject logs."""
    if not folders.exists(lake.spark, lake.path(RECEIVING)):
        return empty_table(
            lake.spark, "entity_nid bigint, delivery_key string, reason string"
        )
    lines = files.read_text(
        lake.spark, f"{lake.path(RECEIVING)}/*/*/*/{rejects.LOG_FILE_GLOB}"
    )
    entity_nid = F.regexp_extract(
        "file_path", r"/log_(-?[0-9]+)_[0-9]+\.gz\z", 1
    ).try_cast("bigint")
    log_entries = lines.select(
        entity_nid.alias("entity_nid"),
        rejects.delivery()[-1],
        rejects.extract_reject_reason(),
    )
    return log_entries.withColumn("delivery_key", folders.unescape_name("delivery_key"))


def _get_log_locations(lake: Lake, orders: DataFrame) -> DataFrame:
    n_logs = F.ceil(F.expr("bad_count + ugly_count") / LINES_PER_LOG)
    return orders.select(
        *DELIVERY_KEY_COLUMNS, _log_path_prefix(lake), n_logs.alias("n_logs")
    )


def _log_path_prefix(lake: Lake) -> Column:
    """Return the path prefix of a delivery's log files, up to the file number."""
    names = [
        F.expr(f"coalesce(nullif({name}, ''), 'unknown')")
        for name in rejects.DELIVERY_NAME_COLUMNS
    ]
    parts = [
        F.lit(lake.path(RECEIVING)),
        *map(folders.escaped, names),
        F.expr("concat('log/log_', entity_nid, '_')"),
    ]
    return F.concat_ws("/", *parts).alias("stem")


def _execute_tasks(tasks: DataFrame) -> None:
    tasks.write.format("noop").mode("append").save()
