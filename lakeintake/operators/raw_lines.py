"""Split raw file bytes into numbered, decoded lines. Files may use different character sets.

Each file's text is divided into chunks (indexed by ``stretch``) of a fixed, even size, so no code unit is split.
Chunks are split into lines independently, in any task. A running count of terminators numbers the lines, and only
the few that cross a chunk boundary are reassembled. Until they are decoded, bytes are treated as Latin-1
text, one character per byte, so that regexes can process them losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import matches, decode_utf8
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import (
    PrefixScan,
    with_running_totals,
    with_prefix_scans,
)
from lakeintake.runtime import materialize, materialize_with_metric
from lakeintake.schemas import FILE_KEY_COLUMNS, LINE_KEY_COLUMNS

CHUNK_BYTES = 1024 * 1024
# Lower bound on the line size limit, even if the entity's record limit is smaller. Oversized lines are never reassembled.
LONGEST_FRAMING_LINE = 16 * 1024 * 1024
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARKS = {
    "UTF-8": b"\xef\xbb\xbf",
    "UTF-16LE": b"\xff\xfe",
    "UTF-16BE": b"\xfe\xff",
}

# Match non-surrogate code units and high/low surrogate pairs.
_VALID_UTF_16_PATTERNS = {
    "UTF-16LE": r"(?s:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+",
    "UTF-16BE": r"(?s:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+",
}
# Each chunk after the first overlaps the previous one by this many bytes, the size of the largest code unit.
_OVERLAP_BYTES = 2
_BLOCK_BITS = 10


def with_byte_offsets(blocks: DataFrame) -> DataFrame:
    """Add ``byte_offset`` and ``file_size`` to numbered ``blocks``, unless both are already present."""
    if {"byte_offset", "file_size"} <= set(blocks.columns):
        return blocks
    size = F.length("content").cast("bigint")
    totals = with_running_totals(
        blocks,
        FILE_KEY_COLUMNS,
        "block_no",
        F.shiftright("block_no", _BLOCK_BITS),
        filled=size,
    )
    return totals.selectExpr(
        *FILE_KEY_COLUMNS,
        "content",
        "filled - length(content) AS byte_offset",
        "filled_total AS file_size",
    )


def split_lines(
    blocks: DataFrame,
    formats: DataFrame,
    stretch_bytes: int = CHUNK_BYTES,
    obey_marks: bool = True,
) -> DataFrame:
    """Split ``blocks`` into lines with a 1-based ``line_no``, ``line_text`` and ``is_blank`` (empty or only spaces).

    ``formats`` is a materialized table with each entity's ``charset``, ``terminator``, ``max_bytes``, and the
    ``header_bytes`` and ``trailer_bytes`` to skip. If ``obey_marks`` is set, a byte-order mark overrides the charset.
    A line ends at every terminator and at the end of the text. ``line_text`` is null if the bytes are invalid or
    too long for any record or header. The result does not depend on block boundaries or on the chunk size,
    ``stretch_bytes``.
    """
    if stretch_bytes < 4 or stretch_bytes % 2:
        raise ValueError("A stretch is an even number of at least four bytes")
    chunks, has_multi_chunk_files = materialize_with_metric(
        _split_into_chunks(blocks, formats, stretch_bytes), F.max("stretch")
    )
    max_line_bytes = F.greatest(
        2 * F.col("max_bytes"), F.lit(LONGEST_FRAMING_LINE)
    ).alias("longest")
    chunks_with_format = lookup_join(
        chunks,
        formats.select("entity_nid", "charset", "terminator", max_line_bytes),
        ["entity_nid"],
    )
    split_chunks = _split_on_terminators(
        _apply_byte_order_marks(chunks_with_format, chunks)
        if obey_marks
        else chunks_with_format.withColumn("mark_bytes", F.lit(0))
    )
    fragments = materialize(
        _explode_fragments(
            _with_line_offsets(split_chunks, has_multi_chunk_files), stretch_bytes
        )
    )
    lines = fragments.where("is_whole").select(
        *LINE_KEY_COLUMNS, "line_text", "is_blank"
    )
    return (
        lines.union(materialize(_reassemble_lines(fragments.where("NOT is_whole"))))
        if has_multi_chunk_files
        else lines
    )


def _split_into_chunks(blocks: DataFrame, formats: DataFrame, size: int) -> DataFrame:
    header_trailer_sizes = formats.select("entity_nid", "header_bytes", "trailer_bytes")
    chunk_indices = f"sequence(low div {size}, (least(high + {_OVERLAP_BYTES}, text_size) - 1) div {size})"
    return (
        lookup_join(with_byte_offsets(blocks), header_trailer_sizes, ["entity_nid"])
        .selectExpr(
            "*",
            "byte_offset - header_bytes AS start",
            "file_size - header_bytes - trailer_bytes AS text_size",
        )
        .selectExpr(
            "*",
            "greatest(start, 0) AS low",
            "least(start + length(content), text_size) AS high",
        )
        .where("low < high")
        .selectExpr("*", f"explode({chunk_indices}) AS stretch")
        .selectExpr(
            "*",
            f"greatest(low, stretch * {size} - {_OVERLAP_BYTES}) AS place",
            f"(stretch + 1) * {size} AS border",
        )
        .withColumn(
            "bytes",
            F.expr(
                "substring(content, int(place - start + 1), int(least(high, border) - place))"
            ),
        )
        .groupBy(*FILE_KEY_COLUMNS, "stretch", F.expr("text_size <= border AS is_last"))
        .agg(_concat_bytes_in_order("place").alias("content"))
    )


def _apply_byte_order_marks(
    chunks_with_format: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Override ``charset`` from each file's byte-order mark (BOM), if any, and add the BOM length as ``mark_bytes``."""
    bom_matches = [
        F.when(
            F.startswith("content", F.lit(bom)),
            F.struct(F.lit(charset), F.lit(len(bom))),
        )
        for charset, bom in BYTE_ORDER_MARKS.items()
    ]
    file_boms = (
        chunks.where("stretch = 0")
        .select(*FILE_KEY_COLUMNS, F.coalesce(*bom_matches).alias("mark"))
        .where("mark IS NOT NULL")
    )
    overrides = {
        "charset": F.coalesce("mark.col1", "charset"),
        "mark_bytes": F.zeroifnull("mark.col2"),
    }
    return lookup_join(
        chunks_with_format, file_boms, FILE_KEY_COLUMNS, "left"
    ).withColumns(overrides)


def _split_on_terminators(chunks: DataFrame) -> DataFrame:
    """Split each chunk into ``pieces`` after every terminator, and count the terminators as ``n_ends``.

    The last piece may be unterminated. A trailing CR is carried over to the next chunk so that a CRLF is never split.
    """

    def encode(text: Column | str) -> Column:
        return F.call_function("encode", text, F.col("charset"))

    def count_carryover_bytes(content: Column) -> Column:
        has_partial_crlf = (F.col("terminator") == "\r\n") & F.endswith(
            content, encode(F.lit("\r"))
        )
        return F.when(has_partial_crlf, code_unit_bytes).otherwise(0)

    content = F.col("content")
    code_unit_bytes = F.length("space")
    skipped_bytes = F.when(F.col("stretch") == 0, F.col("mark_bytes")).otherwise(
        _OVERLAP_BYTES - count_carryover_bytes(content.substr(1, 2))
    )
    length = (
        F.length(content)
        - F.col("skipped")
        - F.when(F.col("is_last"), 0).otherwise(count_carryover_bytes(content))
    )
    fragment_pattern = F.format_string(
        "(?s)(?:%s)*?%s|.+",
        F.repeat(F.lit("."), code_unit_bytes),
        F.decode("ending", LATIN_1),
    )
    is_unterminated = (F.length(content) > 0) & ~(
        F.endswith(content, "ending") & (F.length(content) % code_unit_bytes == 0)
    )
    return (
        chunks.withColumns(
            {"ending": encode(F.col("terminator")), "space": encode(F.lit(" "))}
        )
        .withColumn("skipped", skipped_bytes)
        .withColumn("content", F.substring(content, F.col("skipped") + 1, length))
        .withColumn(
            "pieces",
            F.regexp_extract_all(F.decode(content, LATIN_1), fragment_pattern, 0),
        )
        .withColumn("n_ends", F.size("pieces") - is_unterminated.cast("bigint"))
        .select(
            *FILE_KEY_COLUMNS,
            "stretch",
            "is_last",
            "charset",
            "ending",
            "space",
            "longest",
            "pieces",
            "n_ends",
        )
    )


def _with_line_offsets(chunks: DataFrame, has_multi_chunk_files: bool) -> DataFrame:
    """Add each chunk's line offset (``lines_before``) and the last preceding chunk with a terminator (``last_end``)."""
    scans = {
        "lines_before": PrefixScan(F.col("n_ends")),
        "last_end": PrefixScan.greatest(F.expr("if(n_ends > 0, stretch, NULL)")),
    }
    if not has_multi_chunk_files:
        return chunks.withColumns(dict.fromkeys(scans, F.lit(0).cast("bigint")))
    counts = materialize(
        chunks.where("stretch > 0 OR NOT is_last").select(
            *FILE_KEY_COLUMNS, "stretch", "n_ends"
        )
    )
    offsets = with_prefix_scans(counts, FILE_KEY_COLUMNS, "stretch", **scans).drop(
        "n_ends"
    )
    return lookup_join(chunks, offsets, [*FILE_KEY_COLUMNS, "stretch"], "left").fillna(
        0, list(scans)
    )


def _explode_fragments(chunks: DataFrame, stretch_bytes: int) -> DataFrame:
    """Explode chunks into line fragments. Whole lines are decoded; partial ones keep their ``bytes`` unless oversized."""
    fragments = chunks.select(
        "*", F.posexplode("pieces").alias("place", "piece")
    ).selectExpr(
        *FILE_KEY_COLUMNS,
        "lines_before + place + 1 AS line_no",
        "stretch",
        "charset",
        "space",
        "longest",
        f"encode(piece, '{LATIN_1}') AS piece",
        "if(place < n_ends, length(ending), 0) AS ending_bytes",
        "(place > 0 OR stretch = 0) AND (place < n_ends OR is_last) AS is_whole",
        f"place = 0 AND (stretch - last_end - 2) * {stretch_bytes} > longest AS is_beyond",
    )
    content = F.col("bytes")
    is_all_spaces = F.startswith(content, "space") & (
        F.replace(content.cast("string"), F.expr("string(space)")) == ""
    )
    return fragments.withColumn(
        "bytes", F.expr("substring(piece, 1, length(piece) - ending_bytes)")
    ).select(
        *LINE_KEY_COLUMNS,
        "stretch",
        "charset",
        "longest",
        "is_whole",
        F.length(content).alias("size"),
        ((F.length(content) == 0) | is_all_spaces).alias("is_blank"),
        F.when(
            F.expr("is_whole AND length(bytes) <= longest"), _decode_content(content)
        ).alias("line_text"),
        F.when(F.expr("NOT is_whole AND NOT is_beyond"), content).alias("bytes"),
    )


def _reassemble_lines(fragments: DataFrame) -> DataFrame:
    lines = fragments.groupBy(*LINE_KEY_COLUMNS, "charset", "longest").agg(
        _concat_bytes_in_order("stretch").alias("bytes"),
        F.sum("size").alias("size"),
        F.bool_and("is_blank").alias("is_blank"),
    )
    text = F.when(F.col("size") <= F.col("longest"), _decode_content(F.col("bytes")))
    return lines.select(*LINE_KEY_COLUMNS, text.alias("line_text"), "is_blank")


def _concat_bytes_in_order(order: str) -> Column:
    """Build an aggregate expression that concatenates ``bytes``, sorted by the ``order`` column."""
    return F.expr(
        f"binary(array_join(sort_array(collect_list(struct({order}, string(bytes) AS run))).run, ''))"
    )


def _decode_content(content: Column) -> Column:
    charset = F.col("charset")
    latin1_text = F.decode(content, LATIN_1)
    text = F.when(charset == "UTF-8", decode_utf8(content)).when(
        charset == LATIN_1, latin1_text
    )
    for name, pattern in _VALID_UTF_16_PATTERNS.items():
        text = text.when(
            (charset == name) & matches(latin1_text, pattern), F.decode(content, name)
        )
    return text
