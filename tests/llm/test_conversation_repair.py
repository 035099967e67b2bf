"""All chat turns in these tests are synthetic."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise, product
from pathlib import Path

import pytest

from lakeintake.llm.conversation_repair import (
    _SpillBuffer,
    _repair_conversation,
    audit_conversations,
    repair_conversations,
    repaired_turns,
)
from lakeintake.llm.role_paths import EditCosts, RolePathSearch
from lakeintake.runtime import get_shared_folder
from tests.llm.samples import to_multiset, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def find_turn_faults(turns):
    for index, (role, text) in enumerate(turns):
        if not text.strip(WHITESPACE_CHARS):
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE_CHARS)[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns, faults, costs):
    """Search all edit sequences with up to three consecutive inserts, validating each role prefix with a regex."""

    @cache
    def search(index, initials, n_inserts):
        if not re.fullmatch("s?(ua)*u?", initials):
            return float("inf"), "", ()
        initials, candidates = re.sub("s?(ua)+", "ua", initials), []

        def add_candidate(edit, edit_cost, emitted_turns, next_index, next_n_inserts):
            new_initials = "".join(role[:1] or "?" for role, _ in emitted_turns)
            cost, audit, remaining_turns = search(
                next_index, initials + new_initials, next_n_inserts
            )
            candidates.append(
                (edit_cost + cost, edit + audit, (*emitted_turns, *remaining_turns))
            )

        for role in ("user", "assistant") if n_inserts < 3 else ():
            add_candidate("I", costs.insert, [(role, "")], index, n_inserts + 1)
        if index == len(turns):
            candidates.append(
                (0 if re.fullmatch("(s?(ua)+)?", initials) else float("inf"), "", ())
            )
            return min(candidates)
        add_candidate("D", costs.delete, [], index + 1, 0)
        if faults[index] in (None, "truncated"):
            penalty = costs.truncated if faults[index] else 0
            add_candidate("K", penalty, [turns[index]], index + 1, 0)
            for role in ("user", "assistant"):
                add_candidate(
                    "R", costs.rerole + penalty, [(role, turns[index][1])], index + 1, 0
                )
        return min(candidates)

    return search(0, "", 0)


def brute_force(rows, costs=EditCosts()):
    sorted_rows = sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        conv_rows = list(group)
        turn_numbers, turns = {row[2] for row in conv_rows if row[1]}, [
            row[3:] for row in conv_rows
        ]
        faults = list(find_turn_faults(turns))
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns, faults, costs)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, n_gaps, *map(
            faults.count, ("blank", "duplicate", "truncated")
        ), n_invalid_transitions, cost, audit, digest


def random_turns(seed, n_conversations, max_turns):
    rng = random.Random(seed)
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "", None, "admin"]
    )
    endings = [".", "?", "! \n", "", "…", ".x"]
    return [
        (conv_id, rng.choice([turn] * 8 + [None, turn // 2]), rng.choice(roles), text)
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
        for text in rng.choices(
            [f"é{rng.randrange(max_turns)}{rng.choice(endings)}", None, "\t"],
            [14, 1, 1],
        )
    ]


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "assistant", "Hi."),
        (1, 1, "user", "2+2?"),
        (1, 1, "user", "2+2?"),
        (1, 5, "user", "It is"),
    ]
    edits = (
        repair_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
        .orderBy("position")
        .drop("conv_id", "position")
    )
    assert list(map(tuple, edits.collect())) == [
        (None, None, "", None, "I", 3, "user"),
        (0, "assistant", "Hi.", None, "K", 0, "assistant"),
        (1, "user", "2+2?", None, "K", 0, "user"),
        (1, "user", "2+2?", "duplicate", "D", 4, None),
        (5, "user", "It is", "truncated", "R", 6, "assistant"),
    ]


def test_all_short_role_and_fault_sequences_match_brute_force(spark):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    sequences = [
        sequence
        for length in range(1, 5)
        for sequence in product(turn_templates, repeat=length)
    ]
    rows = [
        (n, i, role, text.format(i))
        for n, turns in enumerate(sequences)
        for i, (role, text) in enumerate(turns)
    ]
    assert to_multiset(
        audit_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    ) == to_multiset(brute_force(rows))


@pytest.mark.parametrize(
    ("costs", "page_chars"), [(EditCosts(), 700), (EditCosts(5, 2, 1, 1), 1)]
)
def test_batching_and_spilling_do_not_change_result(spark, settings, costs, page_chars):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = random_turns(1, 60, 40)
    turns = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "fault", "occurrence", "cost"
    )
    assert to_multiset(
        audit_conversations(turns, costs, page_chars=page_chars).collect()
    ) == to_multiset(brute_force(rows, costs))
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob(
            "lakeintake/backlog-*"
        )
    )


def test_edits_are_consistent_with_audit(spark):
    turns = spark.createDataFrame(random_turns(2, 40, 12), TURNS_SCHEMA)
    reports = {row.conv_id: row for row in audit_conversations(turns).collect()}
    for conv_id, group in groupby(
        repair_conversations(turns).orderBy("conv_id", "position").collect(),
        lambda r: r[0],
    ):
        edits = list(group)
        lines = "\n".join(
            f"{edit.repaired_role}:{edit.text}" for edit in edits if edit.repaired_role
        )
        summary = sum(edit.cost for edit in edits), "".join(edit.edit for edit in edits)
        assert (*summary, sha256(lines.encode()).hexdigest()) == reports[conv_id][-3:]


def test_repaired_turns_match_brute_force_and_are_numbered_consecutively(spark):
    rows = random_turns(3, 40, 12)
    actual = (
        repaired_turns(spark.createDataFrame(rows, TURNS_SCHEMA), page_chars=700)
        .orderBy("conv_id", "turn")
        .collect()
    )
    for conv_id, *_, digest in brute_force(rows):
        turns = [row for row in actual if row.conv_id == conv_id]
        assert [row.turn for row in turns] == list(range(len(turns)))
        assert (
            sha256(
                "\n".join(f"{row.role}:{row.text}" for row in turns).encode()
            ).hexdigest()
            == digest
        )
    source_turns = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    assert {
        (row.conv_id, row.source_turn, row.text) for row in actual if row.text
    } <= source_turns
    assert {row.source_turn for row in actual if not row.text} == {None}


def test_large_conversation_spills_to_disk_in_pages(tmp_path):
    turns = ((str(n), "tool", "x" * 744, None, "") for n in range(20_001))
    repair = _repair_conversation(
        turns,
        RolePathSearch(EditCosts()),
        _SpillBuffer(f"file:{tmp_path}/backlog", 100_000),
    )
    # The need for a deletion is only known at the last turn. Deleting the first gives the lexicographically smallest audit.
    assert next(repair)[1].initial == "D"
    assert len(list(tmp_path.glob("*/*.pointers"))) == 198
    assert {edit.initial for _, edit in repair} == {"R"}
    assert not list(tmp_path.iterdir())


def test_handles_large_turn_numbers_long_texts_and_string_or_null_ids(spark):
    rows = [
        ("a", 2**62 + 1, "user", "x" * 6_000_000),
        ("a", None, "system", "."),
        ("a", 2**62 + 4, "assistant", "!"),
    ]
    turns = spark.createDataFrame(
        [*rows, (None, 0, "user", "lost")],
        "id string, turn long, role string, text string",
    )
    assert to_multiset(
        audit_conversations(turns, id_column="id").collect()
    ) == to_multiset(brute_force(rows))
    assert {
        row.turn for row in repair_conversations(turns, id_column="id").collect()
    } == {row[1] for row in rows}


def test_audit_shuffles_once_and_handles_empty_input(spark):
    audited = audit_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert (
        audited._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert not audited.collect()
