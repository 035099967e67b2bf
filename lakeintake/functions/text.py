"""String matching and extraction helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CONTROL_Z = "\x1a"


def regex_literal(text: str) -> str:
    """Escape ``text`` for literal matching in a Java regex, including inside a character class."""
    return "".join(
        char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):x}}}"
        for char in text
    )


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Return null if there is no match, or an empty string for an empty group."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def parse_integer(text: Column, max_digits: int, signed: bool = False) -> Column:
    """Parse ``text`` as a bigint of 1 to ``max_digits`` ASCII digits, or return null if it is invalid."""
    sign = "-?" if signed else ""
    return F.when(
        matches(text, f"{sign}[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def has_text(text: Column) -> Column:
    """Check whether ``text`` contains a non-space character. Return false for null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings``."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` from ``text``, if present."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every literal occurrence of ``substring`` from ``text`` in a single left-to-right pass."""
    return F.replace(text, F.lit(substring))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def checked_regex(pattern: Column) -> Column:
    """Anchor each regex in the ``pattern`` column at both ends, or return null if it does not compile.

    A single invalid regex fails the whole Spark job, so each one is validated first. Apply this
    to the rules table before joining it to the data.
    """
    anchored = F.concat(F.lit(r"\A(?:"), pattern, F.lit(r")\z"))

    def compiles(candidate: Column) -> Column:
        return F.try_reflect(
            F.lit("java.util.regex.Pattern"), F.lit("compile"), candidate
        ).isNotNull()

    return F.when(
        pattern.isNotNull() & compiles(pattern) & compiles(anchored), anchored
    )


def matches_rule(text: Column, literal: Column, regex: Column) -> Column:
    """Check whether ``text`` equals ``literal`` or matches a ``checked_regex`` pattern. Null rules never match."""
    # Unlike rlike, regexp_instr caches the compiled pattern between consecutive rows.
    return F.coalesce(text == literal, F.regexp_instr(text, regex) > 0, F.lit(False))


def regex_with_group(pattern: Column) -> Column:
    """Return ``pattern`` unchanged if it compiles and has a capture group, otherwise null. See ``checked_regex``."""
    # The appended empty group always matches, but is group 1 only if the pattern has no capture groups.
    probe = checked_regex(F.concat(F.lit("(?:(?!)(?:"), pattern, F.lit(r")|)()\1")))
    return F.when(
        checked_regex(pattern).isNotNull() & (F.regexp_instr(F.lit(""), probe) == 0),
        pattern,
    )


def glob_to_regex(glob: Column) -> Column:
    """Convert ``glob`` to an anchored regex, treating only ``*`` and ``?`` as wildcards.

    Each segment between two ``*`` wildcards is matched atomically at its first occurrence to limit backtracking.
    """
    escaped = F.replace(
        F.regexp_replace(glob, r"[\p{Punct}&&[^*?]]", r"\\$0"), F.lit("?"), F.lit(".")
    )
    atomic_pattern = F.regexp_replace(escaped, r"\*([^*]*+)(?=\*)", "(?>.{0,}?$1)")
    return F.concat(
        F.lit(r"(?s)\A"),
        F.replace(atomic_pattern, F.lit("*"), F.lit(".*")),
        F.lit(r"\z"),
    )
