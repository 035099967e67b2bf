"""Format chosen/rejected conversation pairs for preference training using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns. The loss covers the text and ``turn_end`` of each ``trained_role`` turn."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), self._body(turn))
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the 0-based ``start`` and ``end`` character offsets of the loss spans in ``render(turns)``."""

        def build_span(turn: Column, end: Column) -> Column:
            bounds = (end - F.length(self._body(turn))).alias("start"), (
                end - len(self.separator)
            ).alias("end")
            return F.when(turn["role"] == self.trained_role, F.struct(*bounds))

        lengths = F.transform(
            turns, lambda turn: F.length(self._head(turn)) + F.length(self._body(turn))
        )
        return F.array_compact(
            F.zip_with(turns, _prefix_sums(lengths, F.size(turns)), build_span)
        )

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.turn_start), turn["role"], F.lit(self.role_end))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.turn_end + self.separator))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Render each pair's common prefix of turns as ``prompt`` and the rest of each side as its completion.

    Both inputs have one row per turn: the pair id, ``turn``, ``role`` and ``text``. Other columns are
    ignored. Turn numbers only order the turns within a side; the two sides are compared by position.
    The result has one row per pair: the id, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``,
    ``rejected``, ``rejected_mask`` and ``usable``. Each mask holds the completion's ``loss_spans``, and a
    pair is usable if both masks are non-empty.

    Null text is treated as empty, a null role becomes ``unknown``, and null turn numbers sort last. Ties on
    turn number are broken by role and text. Rows are deduplicated, and rows with a null id are dropped.
    Identical conversations have empty completions; if one side is missing, the prompt is empty. Text is
    never truncated, so each pair must fit in a single row. Empty input produces empty output.
    """
    side_dfs = [
        turns_df.select(
            F.col(id_column).alias("id"), F.lit(side).alias("side"), *_turn_fields()
        )
        for side, turns_df in zip(SIDES, (chosen, rejected))
    ]
    return format_sided_turns(
        side_dfs[0].union(side_dfs[1]), template, "id"
    ).withColumnRenamed("id", id_column)


def format_sided_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Like ``format_preferences``, but for a single DataFrame whose ``side`` column is ``chosen`` or ``rejected``.

    Rows with a null or unrecognized side are dropped. When a pair's rows are co-located, as they
    usually are in a single table, the text of a turn shared by both sides is shuffled only once.
    """
    turn_matches = F.expr(
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    n_common = (F.array_position(F.array_append(turn_matches, False), False) - 1).cast(
        "int"
    )
    completions = {
        side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    prompt = template.render(F.slice("chosen", 1, F.col("n_prompt_turns")))
    pairs_df = _pairs(turns_df, id_column).withColumn("n_prompt_turns", n_common)
    columns = []
    for side in SIDES:
        columns += [
            template.render(F.col(side)).alias(side),
            template.loss_spans(F.col(side)).alias(f"{side}_mask"),
        ]
    has_trained_role = [
        F.array_contains(F.col(side)["role"], template.trained_role) for side in SIDES
    ]
    return pairs_df.withColumns({"prompt": prompt, **completions}).select(
        F.col("id").alias(id_column),
        "n_prompt_turns",
        "prompt",
        *columns,
        F.least(*has_trained_role).alias("usable"),
    )


def _turn_fields() -> list[Column]:
    return [
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
    ]


def _pairs(turns_df: DataFrame, id_column: str) -> DataFrame:
    """Collect each pair's sorted turns per side. Turns are shuffled as one array, which each side indexes by hash."""

    def get_side_turns(side: str) -> Column:
        by_hash = F.map_from_arrays(
            F.transform("turns", lambda t: F.xxhash64(t)), "turns"
        )
        matched = F.map_zip_with(
            by_hash,
            F.map_from_arrays(side, side),
            lambda _, t, h: F.when(h.isNotNull(), t),
        )
        return F.sort_array(F.array_compact(F.map_values(matched))).alias(side)

    turn_number, role, text = _turn_fields()
    turn = F.struct(
        F.coalesce(turn_number, F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(role, F.lit("unknown")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    hashes = [
        F.collect_set(F.when(F.col("side") == side, F.xxhash64(turn))).alias(side)
        for side in SIDES
    ]
    valid_df = turns_df.where(F.col(id_column).isNotNull() & F.col("side").isin(*SIDES))
    grouped_df = valid_df.groupBy(F.col(id_column).alias("id")).agg(
        F.collect_set(turn).alias("turns"), *hashes
    )
    return grouped_df.select("id", *map(get_side_turns, SIDES))


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute inclusive prefix sums of ``count`` values by adding shifted copies, doubling the shift at each step."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        zeros = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        return F.zip_with(
            sums,
            F.slice(F.concat(zeros, sums), 1, F.size(sums)),
            lambda x, shifted: x + shifted,
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(count)) - 1), values, add_shifted
    )
