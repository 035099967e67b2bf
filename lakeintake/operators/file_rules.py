"""Select each delivery's files using its entity's globs and manifests, and extract record counts and timestamps.

Globs are converted to regexes with column expressions, once per entity, and joined to the file names.
This processes all entities in a single pass, regardless of how many different rules they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import glob_to_regex, parse_integer
from lakeintake.functions.times import parse_time_with_format
from lakeintake.operators.feed_settings import FROM_MANIFEST, FROM_NAME
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.raw_lines import CHUNK_BYTES, split_lines
from lakeintake.runtime import materialize_with_metric
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, FILE_KEY_COLUMNS

MANIFEST = "manifest"
PICKED = "picked"
MISSING = "missing"
IGNORED = "ignored"


def select_files(
    blocks: DataFrame, settings: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per delivered or listed file for the entities in the materialized ``settings`` table.

    ``file_state`` is ``manifest`` for a file that matches the manifest glob, and ``missing`` for a file that is
    listed in a manifest but was not delivered. Any other file is ``picked`` if it matches the file glob and, when
    its entity uses manifests, is listed; otherwise it is ``ignored``. For picked and missing files, the entity's
    rules extract ``expected_count`` and ``extracted_at`` from the file name or manifest entry.
    """
    glob_regexes = settings.select(
        "entity_nid",
        *[glob_to_regex(F.col(g)).alias(g) for g in ("file_glob", "manifest_glob")],
    )
    delivered_files = lookup_join(
        blocks.select(*FILE_KEY_COLUMNS).distinct(), glob_regexes, ["entity_nid"]
    ).selectExpr(
        *FILE_KEY_COLUMNS,
        "regexp_instr(file_name, file_glob) > 0 AS is_wanted",
        "regexp_instr(file_name, manifest_glob) > 0 AS lists",
    )
    delivered_files, has_manifest = materialize_with_metric(
        delivered_files, F.bool_or("lists")
    )
    files = delivered_files.withColumn("entry", F.lit(None).cast("string"))
    if has_manifest:
        manifests = lookup_join(
            blocks, delivered_files.where("lists"), FILE_KEY_COLUMNS, "left_semi"
        )
        files = delivered_files.join(
            _parse_manifest_entries(manifests, settings, chunk_bytes),
            FILE_KEY_COLUMNS,
            "full",
        )
    state = (
        F.when(F.col("lists"), MANIFEST)
        .when(F.isnull("is_wanted"), MISSING)
        .when(F.expr("is_wanted AND (lists IS NULL OR entry IS NOT NULL)"), PICKED)
        .otherwise(IGNORED)
    )
    files_with_settings = lookup_join(
        files.withColumn("file_state", state), settings, ["entity_nid"]
    )
    return files_with_settings.withColumns(
        {rule: _extract_by_rule(rule) for rule in ("count", "time")}
    ).select(
        *FILE_KEY_COLUMNS,
        "file_state",
        parse_integer(F.col("count"), 12).alias("expected_count"),
        parse_time_with_format(F.col("time"), F.col("time_layout")).alias(
            "extracted_at"
        ),
    )


def _parse_manifest_entries(
    manifests: DataFrame, settings: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the last ``entry`` for each listed file name. Manifests are UTF-8, and each CR or LF ends a line."""
    manifest_format = {
        "charset": "UTF-8",
        "terminator": "\n",
        "header_bytes": 0,
        "trailer_bytes": 0,
        "max_bytes": 0,
    }
    formats = settings.select("entity_nid").withColumns(
        {name: F.lit(value) for name, value in manifest_format.items()}
    )
    content = F.replace(F.col("content").cast("string"), F.lit("\r"), F.lit("\n")).cast(
        "binary"
    )
    lines = split_lines(
        manifests.withColumn("content", content), formats, chunk_bytes, obey_marks=False
    )
    name = F.regexp_extract("line_text", r"\A(?!#)[^ ;|]++", 0).alias("listed")
    last_entries = lines.groupBy(*DELIVERY_KEY_COLUMNS, name).agg(
        F.max_by("line_text", F.struct("file_name", "line_no")).alias("entry")
    )
    return last_entries.where("listed != ''").withColumnRenamed("listed", "file_name")


def _extract_by_rule(rule: str) -> Column:
    method = F.col(f"{rule}_method")
    source_text = F.when(method == FROM_NAME, F.col("file_name")).when(
        method == FROM_MANIFEST, F.col("entry")
    )
    extracted = F.call_function(
        "regexp_extract", source_text, F.col(f"{rule}_regex"), F.lit(1)
    )
    return F.when(F.col("file_state").isin(PICKED, MISSING), extracted)
