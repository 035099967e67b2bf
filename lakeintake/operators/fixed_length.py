"""Parse fixed-length records into fields by byte width."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import parse_number
from lakeintake.functions.delimited import clean_value
from lakeintake.functions.text import decode_utf8, parse_integer
from lakeintake.functions.times import parse_compact_date

# This charset maps bytes to characters one-to-one, which lets a regex count bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"

_TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "STRING": lambda text: text,
    "INTEGER": lambda text: parse_integer(text, 18, signed=True),
    "DECIMAL": lambda text: parse_number(text, F.lit("DECIMAL")),
    "DATE": parse_compact_date,
}


@dataclass(frozen=True)
class FixedField:
    """A field of ``width`` bytes. ``DATE`` values use the ``yyyyMMdd`` format."""

    name: str
    width: int
    data_type: str = "STRING"

    def __post_init__(self) -> None:
        if self.width < 1 or self.data_type not in _TYPE_PARSERS:
            raise ValueError(
                f"Field {self.name!r} needs a positive width and a type among {sorted(_TYPE_PARSERS)}"
            )


def parse_fixed_length_records(
    blocks: DataFrame,
    content_column: str,
    record_bytes: int,
    fields: Sequence[FixedField],
) -> DataFrame:
    """Return one row per record in ``content_column``, numbered from 1 within its block.

    A field is null if it is blank, is not valid UTF-8 or cannot be parsed as its type. A truncated final
    record is flagged with ``is_short`` and has null fields. The other columns of ``blocks`` are preserved.
    """
    if not 0 < sum(field.width for field in fields) <= record_bytes:
        raise ValueError(f"The fields must take between 1 and {record_bytes} bytes")
    passthrough_columns = [name for name in blocks.columns if name != content_column]
    single_byte_text = F.decode(
        F.col(content_column).cast("binary"), _SINGLE_BYTE_CHARSET
    )
    raw_records = F.regexp_extract_all(
        single_byte_text, F.lit(f"(?s).{{1,{record_bytes}}}"), 0
    )
    records = blocks.select(*passthrough_columns, F.posexplode(raw_records)).select(
        *passthrough_columns,
        F.expr("pos + 1 AS record_no"),
        F.encode("col", _SINGLE_BYTE_CHARSET).alias("record"),
    )
    is_short = F.octet_length("record") < record_bytes
    start_positions = accumulate((field.width for field in fields), initial=1)
    text_columns = [
        F.when(
            ~is_short,
            clean_value(decode_utf8(F.substring("record", start, field.width))),
        ).alias(field.name)
        for field, start in zip(fields, start_positions)
    ]
    typed_columns = {
        field.name: _TYPE_PARSERS[field.data_type](F.col(field.name))
        for field in fields
    }
    return records.select(
        *passthrough_columns, "record_no", is_short.alias("is_short"), *text_columns
    ).withColumns(typed_columns)
