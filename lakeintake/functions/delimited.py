"""Strict parsing of delimited lines.

Spark's ``from_csv`` requires one schema for all rows and silently repairs malformed quoting. A landing
zone mixes lines from many entities, and malformed lines must be reported, so lines are
validated and split with regular expressions. All patterns are possessive, so they run in linear
time and constant stack space regardless of line length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import VALUE_PATTERNS
from lakeintake.functions.text import (
    BYTE_ORDER_MARK,
    CONTROL_Z,
    empty_as_null,
    matches,
    regex_literal,
    remove_prefix,
)


def clean_value(field: Column) -> Column:
    """Trim spaces from a field and return null if the result is empty."""
    return empty_as_null(F.trim(field))


@dataclass(frozen=True)
class TextFormat:
    """Format of the delimited files in a landing zone.

    A field either contains no quotes or delimiters, or is fully quoted with embedded quotes doubled.
    With ``trailing_delimiter``, the last field is also followed by a delimiter. If
    ``record_pattern`` is set, the entire record must match it.
    """

    delimiter: str = ","
    quote: str = '"'
    terminator: str = "\r\n"
    trailing_delimiter: bool = False
    charset: str = "UTF-8"
    max_record_bytes: int = 262_144
    record_pattern: str | None = None
    trailer_prefix: str = "TRAILER|"
    file_suffix: str = ".csv"

    def __post_init__(self) -> None:
        special_chars = {self.delimiter, self.quote}
        if len(special_chars) != 2 or any(
            len(char) != 1 or char.isalnum() or char in "-." for char in special_chars
        ):
            raise ValueError(
                "The delimiter and the quote must be two different characters that no number or word holds"
            )

    @property
    def max_fields(self) -> int:
        """The maximum number of fields in a well-formed line."""
        return self.max_record_bytes + 1

    def framing(self, line_no: Column, line: Column) -> Column:
        """Classify a non-data line as ``header``, ``trailer`` or ``blank``. Return null for data records."""
        return (
            F.when(line_no == 1, "header")
            .when(line.startswith(self.trailer_prefix), "trailer")
            .when(matches(line, f"[ {CONTROL_Z}]*+"), "blank")
        )

    def is_oversized(self, line: Column) -> Column:
        """Check whether the UTF-8 size of ``line`` exceeds ``max_record_bytes``."""
        return F.octet_length(line) > self.max_record_bytes

    def flaw(self, line: Column) -> Column:
        """Return any record-level error: ``size``, ``encoding`` or ``pattern``. Callers can chain more ``when`` cases."""
        error = F.when(self.is_oversized(line), "size").when(
            ~F.is_valid_utf8(line), "encoding"
        )
        return (
            error
            if self.record_pattern is None
            else error.when(~matches(line, self.record_pattern), "pattern")
        )

    def is_well_formed(self, line: Column) -> Column:
        """Check whether ``line`` is within the size limit and correctly quoted and delimited."""
        field_pattern = self._field_pattern
        delimiter = regex_literal(self.delimiter)
        has_valid_syntax = ~line.contains(self.quote) | matches(
            line, f"(?:{field_pattern})(?:{delimiter}(?:{field_pattern}))*+"
        )
        if self.trailing_delimiter:
            has_valid_syntax &= line.endswith(self.delimiter)
        return ~self.is_oversized(line) & has_valid_syntax

    def cut(self, line: Column) -> Column:
        """Split a well-formed ``line`` into raw fields, preserving quotes."""
        return self._without_trailing(
            F.when(line.contains(self.quote), self._scan(line)).otherwise(
                self._split(line)
            )
        )

    def unquoted(self, field: Column) -> Column:
        """Strip the enclosing quotes from a field returned by ``cut`` and unescape embedded quotes."""
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2),
            F.lit(self.quote * 2),
            F.lit(self.quote),
        )
        return F.when(field.startswith(self.quote), unescaped).otherwise(field)

    def fields(self, line: Column) -> Column:
        """Split a well-formed ``line`` into unquoted fields without trimming them."""
        unquoted = F.transform(self._scan(line), lambda field: self.unquoted(field))
        return self._without_trailing(
            F.when(line.contains(self.quote), unquoted).otherwise(self._split(line))
        )

    def values(self, line: Column) -> Column:
        """Return the cleaned values of ``line``, or null if it is malformed."""
        return F.when(
            self.is_well_formed(line), F.transform(self.fields(line), clean_value)
        )

    def header_names(self, line: Column) -> Column:
        """Parse column names from a header line, ignoring a leading byte-order mark."""
        return self.values(remove_prefix(line, BYTE_ORDER_MARK))

    def good_record_pattern(self, data_types: Column) -> Column:
        """Build a regex matching lines with exactly one valid field for each type in ``data_types``."""
        quote = regex_literal(self.quote)
        delimiter = regex_literal(self.delimiter)
        padding = "" if " " in (self.delimiter, self.quote) else " *+"
        padded_patterns = [
            f"{padding}(?:{pattern}|){padding}" for pattern in VALUE_PATTERNS.values()
        ]
        patterns_by_type = F.map_from_arrays(
            F.lit(list(VALUE_PATTERNS)),
            F.lit([f"{quote}{p}{quote}|{p}" for p in padded_patterns]),
        )
        field_patterns = F.transform(
            data_types,
            lambda name: F.coalesce(patterns_by_type[name], F.lit(self._field_pattern)),
        )
        suffix = delimiter if self.trailing_delimiter else ""
        return F.concat(
            F.lit(r"\A(?>"),
            F.array_join(field_patterns, f"){delimiter}(?>"),
            F.lit(rf"){suffix}\z"),
        )

    def _split(self, line: Column) -> Column:
        # The JVM splits on a single backslash-escaped character without compiling a regex.
        return F.split(line, "\\" + self.delimiter)

    def _scan(self, line: Column) -> Column:
        field_and_delimiter = f"({self._field_pattern}){regex_literal(self.delimiter)}"
        return F.regexp_extract_all(
            F.concat(line, F.lit(self.delimiter)), F.lit(field_and_delimiter), 1
        )

    def _without_trailing(self, fields: Column) -> Column:
        return (
            F.slice(fields, 1, F.size(fields) - 1)
            if self.trailing_delimiter
            else fields
        )

    @property
    def _field_pattern(self) -> str:
        quote = regex_literal(self.quote)
        delimiter = regex_literal(self.delimiter)
        return f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}|[^{quote}{delimiter}]*+"


QUOTED_CSV = TextFormat()
