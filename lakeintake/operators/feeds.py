"""Parse feeds: raw files in entity-specific formats, delivered as blocks of bytes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import matches_rule
from lakeintake.operators import file_rules, quoted_records, raw_lines, records
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import materialize
from lakeintake.schemas import FILE_KEY_COLUMNS, LINE_KEY_COLUMNS


class FeedPipeline:
    """Parses ``blocks`` into records for entities with valid ``settings``. Each step runs on first access."""

    def __init__(
        self,
        blocks: DataFrame,
        settings: DataFrame,
        stretch_bytes: int = raw_lines.CHUNK_BYTES,
    ) -> None:
        self._blocks = blocks
        self._settings = settings
        self._stretch_bytes = stretch_bytes

    @cached_property
    def syntax(self) -> DataFrame:
        """The settings and syntax patterns of entities whose settings are valid."""
        return materialize(quoted_records.with_syntax_patterns(self._settings)).where(
            "problem IS NULL"
        )

    @cached_property
    def files(self) -> DataFrame:
        """All delivered or listed files with their state; see ``file_rules.select_files``."""
        return materialize(
            file_rules.select_files(self._blocks, self.syntax, self._stretch_bytes)
        )

    @cached_property
    def picked(self) -> DataFrame:
        """The files selected for loading."""
        return self.files.where(F.col("file_state") == file_rules.PICKED)

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of the selected files; see ``raw_lines.split_lines``."""
        blocks = lookup_join(self._blocks, self.picked, FILE_KEY_COLUMNS, "left_semi")
        return raw_lines.split_lines(blocks, self.syntax, self._stretch_bytes)

    @cached_property
    def rows(self) -> DataFrame:
        """The records and framing lines of the selected files; see ``quoted_records.assemble_records``."""
        return quoted_records.assemble_records(self.lines, self._sizes, self.syntax)

    def headers(self) -> DataFrame:
        """Return the trimmed ``header_names`` of each file whose first header line is well-formed delimited text."""
        text = F.col("line_text")
        first_lines = lookup_join(
            self.lines.where("line_no = 1"),
            self.syntax.where("header_lines > 0"),
            ["entity_nid"],
        )
        valid_headers = first_lines.join(self._sizes, FILE_KEY_COLUMNS).where(
            (F.col("n_lines") > 0) & quoted_records.is_delimited(text)
        )
        names = F.transform(quoted_records.fields(text), lambda name: F.trim(name))
        return valid_headers.select(*FILE_KEY_COLUMNS, names.alias("header_names"))

    def framing_checks(self) -> DataFrame:
        """Check whether each file's first header line and last trailer line, if any, match their patterns."""
        should_check = {
            "header": F.expr("line_no = 1 AND header_lines > 0"),
            "trailer": F.expr(
                "line_no = n_lines AND trailer_lines > 0 AND line_no > header_lines"
            ),
        }
        patterns = {
            f"{part}_pattern": F.regexp_replace(f"{part}_pattern", r"\\r\\n\z", "")
            for part in should_check
        }
        text_rules = {
            part: F.struct(
                *records.build_text_rule(f"{part}_pattern", f"{part}_is_regex")
            )
            for part in should_check
        }
        rules = materialize(self.syntax.withColumns(patterns).withColumns(text_rules))

        def build_part_check(part: str) -> Column:
            is_match = matches_rule(
                F.col("line_text"), F.col(f"{part}.col1"), F.col(f"{part}.col2")
            )
            return F.bool_and(
                ~should_check[part] | F.isnull(f"{part}_pattern") | is_match
            ).alias(f"{part}_ok")

        boundary_lines = self._sizes.where("n_lines > 0").selectExpr(
            "*", "explode(array(1L, n_lines)) AS line_no"
        )
        return (
            lookup_join(
                self.lines.join(boundary_lines, LINE_KEY_COLUMNS), rules, ["entity_nid"]
            )
            .groupBy(*FILE_KEY_COLUMNS)
            .agg(*map(build_part_check, should_check))
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        return materialize(quoted_records.count_lines(self.lines))
