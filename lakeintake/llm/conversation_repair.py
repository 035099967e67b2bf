"""Repair conversation structure: blank, duplicate and truncated turns, and out-of-order roles.

Turns are shuffled once by conversation and sorted by turn number. Each task then streams through them,
carrying the ``role_paths`` search state across Arrow batches. The optimal edits are only known at the end
of a conversation, so its turns and backpointers are buffered. For very large conversations the buffer
spills page by page, which keeps memory bounded regardless of the number of turns.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeintake.llm.frames import use_small_batches, valid_text
from lakeintake.llm.role_paths import (
    INITIAL_FRONTIER,
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    TRUNCATED,
    Edit,
    EditCosts,
    RolePathSearch,
    backtrack,
)
from lakeintake.runtime import new_temp_path
from lakeintake.sources import folders
from lakeintake.sources.file_tasks import resolve_arrow_path

PAGE_CHARS = 16 * 1024 * 1024
# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = frozenset({"su", "ua", "au"})

# Turn numbers are passed as strings because pandas converts integer columns containing nulls to floats.
_EDITS_SCHEMA = """
    position long, turn string, role string, text string, fault string, edit string, cost long, repaired_role string"""
_TURNS_SCHEMA = "turn long, role string, text string, source_turn string"
_REPORTS_SCHEMA = """
    gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string"""
_CHARS_PER_TURN = 256
_ROWS_PER_BATCH = 1024

# (turn number, role, text, fault, role initial). The initial is empty unless it is s, u or a.
_Turn = tuple[str | None, str, str, str | None, str]
_Repair = Iterator[tuple[_Turn, Edit]]
_INSERTED_TURN = (None, None, "", None, "")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    page_chars: int = PAGE_CHARS,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid.

    A valid conversation is either empty or an optional system turn followed by user-assistant pairs.

    ``turns`` must contain the id, ``turn``, ``role`` and ``text``; other columns are ignored. The result has one
    row per edit: the id, its 0-based ``position``, the affected ``turn``, ``role`` and ``text``, the turn's
    ``fault``, the ``edit`` code (K keep, R reassign role, D delete, I insert an empty turn), its ``cost``
    and the ``repaired_role``. Rows with a non-null ``repaired_role`` form the repaired conversation.

    A turn's fault is the first match among ``blank`` (whitespace only), ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (does not end in one of ``.!?``). Blank and duplicate turns are always deleted.
    Roles are matched by their initial. Ties between equal-cost repairs are broken alphabetically by edit sequence.

    A null role or text is treated as empty. Null turn numbers sort first, and turns with the same number are
    ordered by role and text. Repeated rows count as duplicates. Rows with a null id are dropped, and empty input
    returns an empty result. A task keeps about ``page_chars`` characters of a conversation in memory, or a single
    turn if that is longer.
    """
    edits = _run_repair(
        turns, costs, id_column, page_chars, _to_edit_rows, _EDITS_SCHEMA
    )
    return edits.withColumn("turn", F.col("turn").cast("long"))


def repaired_turns(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    page_chars: int = PAGE_CHARS,
) -> DataFrame:
    """Apply the ``repair_conversations`` edits and return the id, 0-based ``turn``, ``role`` and ``text``.

    ``source_turn`` is the original turn number; inserted turns have a null ``source_turn`` and empty text. Turns are
    renumbered while streaming to avoid a second shuffle. A fully deleted conversation produces no rows.
    """
    repaired = _run_repair(
        turns, costs, id_column, page_chars, _to_turn_rows, _TURNS_SCHEMA
    )
    return repaired.withColumn("source_turn", F.col("source_turn").cast("long"))


def audit_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    page_chars: int = PAGE_CHARS,
) -> DataFrame:
    """Summarise the ``repair_conversations`` edits in one row per conversation, aggregating while streaming.

    Counts ``gaps`` (missing turn numbers between the first and last, capped at the maximum long), turns with each
    fault and ``illegal`` role transitions. ``cost`` is the total edit cost and ``audit`` is the sequence of edit
    codes. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    return _run_repair(
        turns, costs, id_column, page_chars, _to_report_rows, _REPORTS_SCHEMA
    )


def _run_repair(
    turns: DataFrame,
    costs: EditCosts,
    id_column: str,
    page_chars: int,
    to_rows: Callable[[_Repair], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    spark = turns.sparkSession
    use_small_batches(spark)
    sorted_turns = _detect_faults(turns, id_column)
    schema = StructType(
        [
            StructField(id_column, sorted_turns.schema["id"].dataType),
            *StructType.fromDDL(schema_ddl),
        ]
    )
    new_backlog = partial(
        _SpillBuffer,
        folders.qualify_path(spark, new_temp_path(spark, "backlog")),
        page_chars,
    )
    return sorted_turns.mapInPandas(
        partial(_repair_partition, costs, new_backlog, to_rows), schema
    )


def _detect_faults(turns: DataFrame, id_column: str) -> DataFrame:
    """Return sorted rows of ``id`` and the ``_Turn`` fields. Duplicate detection uses a sort, not an in-memory set."""
    normalised_turns = turns.select(
        F.col(id_column).alias("id"),
        F.col("turn").cast("long"),
        valid_text("role").alias("role"),
        valid_text("text").alias("text"),
    )
    text = F.col("text")
    occurrence = F.row_number().over(
        Window.partitionBy("id", "role", "text").orderBy("turn")
    )
    fault = (
        F.when(~text.rlike(r"[^ \t-\r]"), BLANK)
        .when(F.col("occurrence") > 1, DUPLICATE)
        .when(~text.rlike(r"[.!?][ \t-\r]*+\z"), TRUNCATED)
    )
    initial = F.regexp_extract("role", r"\A[sua]", 0)
    return (
        normalised_turns.where("id IS NOT NULL")
        .repartition("id")
        .withColumn("occurrence", occurrence)
        .sortWithinPartitions("id", "turn", "role", "text", "occurrence")
        .select(
            "id",
            F.col("turn").cast("string"),
            "role",
            "text",
            fault.alias("fault"),
            initial.alias("initial"),
        )
    )


class _SpillBuffer:
    """Paged buffer of a conversation's turns and backpointers.

    All pages but the last are spilled to a temporary directory, which is deleted on close.
    """

    def __init__(self, path_prefix: str, page_chars: int) -> None:
        self._folder_stem = path_prefix
        self._page_chars = page_chars
        self._n_spilled = 0
        self._turns = []
        self._pointers = bytearray()
        self._chars = 0

    @property
    def pages(self) -> range:
        return range(self._n_spilled + 1)

    def append(self, turn: _Turn, pointers: int) -> None:
        if self._chars > self._page_chars:
            self._spill()
        self._turns.append(turn)
        self._pointers.append(pointers)
        self._chars += len(turn[2]) + _CHARS_PER_TURN

    def pointers(self, page: int) -> bytes:
        return (
            self._read(f"{page}.pointers") if page < self._n_spilled else self._pointers
        )

    def turns(self, page: int) -> list[_Turn]:
        return (
            json.loads(self._read(f"{page}.turns"))
            if page < self._n_spilled
            else self._turns
        )

    def close(self) -> None:
        if self._n_spilled:
            self._file_system.delete_dir(self._own_folder)

    def _spill(self) -> None:
        if not self._n_spilled:
            self._file_system, self._own_folder = resolve_arrow_path(
                f"{self._folder_stem}-{uuid.uuid4().hex}"
            )
            self._file_system.create_dir(self._own_folder)
        for kind, content in {
            "pointers": self._pointers,
            "turns": json.dumps(self._turns).encode(),
        }.items():
            with self._file_system.open_output_stream(
                f"{self._own_folder}/{self._n_spilled}.{kind}", "zstd"
            ) as file:
                file.write(content)
        self._n_spilled += 1
        self._turns, self._pointers, self._chars = [], bytearray(), 0

    def _read(self, name: str) -> bytes:
        with self._file_system.open_input_stream(
            f"{self._own_folder}/{name}", "zstd"
        ) as file:
            return file.read()


def _repair_partition(
    costs: EditCosts,
    new_backlog: Callable[[], _SpillBuffer],
    to_rows: Callable[[_Repair], Iterable[tuple]],
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    search = RolePathSearch(costs)
    input_rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    results = (
        (conversation_id, *result)
        for conversation_id, rows in groupby(input_rows, itemgetter(0))
        for result in to_rows(
            _repair_conversation((row[1:] for row in rows), search, new_backlog())
        )
    )
    while output_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pd.DataFrame(output_rows)


def _repair_conversation(
    turns: Iterable[_Turn], search: RolePathSearch, buffer: _SpillBuffer
) -> _Repair:
    """Run the forward search, backtrack to each page boundary, then yield ``(turn, edit)`` pairs page by page."""
    with closing(buffer):
        frontier = INITIAL_FRONTIER
        for turn in turns:
            *_, fault, initial = turn
            frontier, pointers = search.advance(frontier, initial, fault)
            buffer.append(turn, pointers)
        final_state, trailing_inserts = search.ending(frontier)
        page_end_states = [final_state]
        for page in reversed(buffer.pages[1:]):
            page_end_states.append(
                backtrack(buffer.pointers(page), page_end_states[-1])[0]
            )
        for page in buffer.pages:
            states = backtrack(buffer.pointers(page), page_end_states.pop())
            for turn, prev_state, next_state in zip(
                buffer.turns(page), states, states[1:]
            ):
                *_, fault, initial = turn
                for edit in search.edits(prev_state, next_state, initial, fault):
                    yield _INSERTED_TURN if edit.initial == INSERT else turn, edit
    yield from ((_INSERTED_TURN, edit) for edit in trailing_inserts)


def _to_edit_rows(repair: _Repair) -> Iterator[tuple]:
    for position, ((number, role, text, fault, _), edit) in enumerate(repair):
        yield position, number, role, text, fault, edit.initial, edit.cost, (
            role if edit.initial == KEEP else edit.role
        )


def _to_turn_rows(repair: _Repair) -> Iterator[tuple]:
    retained = ((turn, edit) for turn, edit in repair if edit.initial != DELETE)
    for position, ((number, role, text, *_), edit) in enumerate(retained):
        yield position, edit.role or role, text, number


def _to_report_rows(repair: _Repair) -> Iterator[tuple]:
    counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    prev_number, prev_role, separator = None, None, ""
    for (number, role, text, fault, _), edit in repair:
        edit_codes.append(ord(edit.initial))
        counts["cost"] += edit.cost
        if edit.initial != DELETE:
            digest.update(f"{separator}{edit.role or role}:{text}".encode())
            separator = "\n"
        if edit.initial != INSERT:
            counts[fault] += 1
            counts["illegal"] += (
                prev_role is not None
                and prev_role[:1] + role[:1] not in VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += (
                0
                if prev_number in (None, number)
                else int(number) - int(prev_number) - 1
            )
            prev_number, prev_role = number, role
    totals = (counts[name] for name in (*FAULTS, "illegal", "cost"))
    yield min(
        counts["gaps"], 2**63 - 1
    ), *totals, edit_codes.decode(), digest.hexdigest()
