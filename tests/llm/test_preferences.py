"""All chat turns in these tests are synthetic."""

import random
from itertools import takewhile

import pytest

from lakeintake.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_sided_turns,
)
from tests.llm.samples import with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">", "|", "bot")


def collect_formatted_pairs(spark, chosen, rejected, template=MINIMAL_TEMPLATE):
    dfs = [spark.createDataFrame(rows, TURNS_SCHEMA) for rows in (chosen, rejected)]
    dfs = [with_clashing_columns(df, "side", "turns", "chosen") for df in dfs]
    return format_preferences(*dfs, template).orderBy("conv_id").collect()


def get_masked_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_formats_example_pair(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Thanks"),
        (1, 5, "assistant", "Gladly"),
    ]
    [row] = collect_formatted_pairs(
        spark,
        chosen,
        [*prompt_turns, (1, 3, "assistant", "5"), (1, 4, "user", "Thanks")],
        ChatTemplate(),
    )
    assert row.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in prompt_turns
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert get_masked_spans(row, "chosen") == ["4 😀<|im_end|>", "Gladly<|im_end|>"]
    assert get_masked_spans(row, "rejected") == ["5<|im_end|>"]


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    shared_turns = [
        (1, 0, "a", "q"),
        (1, 0, "a", "q"),
        (1, None, "bot", "end"),
        (1, 1, None, None),
        (None, 0, "a", "lost"),
    ]
    chosen = [
        *shared_turns,
        (2, 0, "bot", long_text),
        (4, 0, "b", ""),
        (4, 0, "a", "z"),
        (4, 1, "bot", "t"),
    ]
    rejected = [
        *shared_turns[1:],
        (3, 0, "a", "only"),
        (4, 3, "a", "z"),
        (4, 7, "b", None),
        (4, 9, "a", "t"),
    ]
    rows = collect_formatted_pairs(spark, chosen, rejected)
    assert [
        (row.conv_id, row.n_prompt_turns, row.prompt, row.chosen, row.rejected)
        for row in rows
    ] == [
        (1, 3, "<a:q>|<unknown:>|<bot:end>|", "", ""),
        (2, 0, "", f"<bot:{long_text}>|", ""),
        (3, 0, "", "", "<a:only>|"),
        (4, 2, "<a:z>|<b:>|", "<bot:t>|", "<a:t>|"),
    ]
    assert not any(row.usable for row in rows)


def test_turns_are_aligned_by_rank_and_long_pair_yields_one_row(spark):
    def make_turns(start, step, reply):
        return [
            (1, start + step * n, "bot", "same" if n < 1100 else reply)
            for n in range(40_000)
        ]

    [row] = collect_formatted_pairs(
        spark, make_turns(0, 1, "yes"), make_turns(1, 1000, "no")
    )
    assert (row.n_prompt_turns, row.prompt, row.usable) == (
        1100,
        "<bot:same>|" * 1100,
        True,
    )
    assert (
        get_masked_spans(row, "chosen") == ["yes>"] * 38_900
        and get_masked_spans(row, "rejected") == ["no>"] * 38_900
    )


def test_random_pairs_match_brute_force(spark):
    rng = random.Random(1)

    def generate_turns():
        return [
            (rng.choice(["bot", "me"]), rng.choice(["", "é"]))
            for _ in range(rng.randrange(1, 9))
        ]

    def render(turns):
        return "".join(f"<{role}:{text}>|" for role, text in turns)

    pairs = []
    for _ in range(80):
        prefix = generate_turns()
        suffix = generate_turns()
        pairs.append(
            (
                prefix + generate_turns()[:2] + suffix,
                prefix + generate_turns()[:2] + suffix,
            )
        )
    rows_by_side = [
        [
            (n, i, *turn)
            for n, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    for row, pair in zip(
        collect_formatted_pairs(spark, *rows_by_side), pairs, strict=True
    ):
        n_prompt_turns = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert row.prompt == render(pair[0][:n_prompt_turns])
        for side, conversation in zip(("chosen", "rejected"), pair):
            assert row[side] == render(conversation[n_prompt_turns:])
            assert get_masked_spans(row, side) == [
                f"{text}>"
                for role, text in conversation[n_prompt_turns:]
                if role == "bot"
            ]
        assert row.usable == bool(row.chosen_mask and row.rejected_mask)


@pytest.mark.parametrize("partitions", [1, 5])
def test_formats_combined_table_regardless_of_partitioning(spark, partitions):
    shared_turns = [
        (1, turn, "me", "same", side)
        for turn in (0, 2)
        for side in ("chosen", "rejected")
    ]
    replies = [(1, 1, "bot", "yes", "chosen"), (1, 1, "bot", "no", "rejected")]
    invalid_side_turns = [(1, 0, "me", "draft", "other"), (2, 0, "me", "draft", None)]
    df = spark.createDataFrame(
        [*shared_turns, *replies, *invalid_side_turns], f"{TURNS_SCHEMA}, side string"
    ).repartition(partitions)
    [row] = format_sided_turns(df, MINIMAL_TEMPLATE).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        "<me:same>|",
        "<bot:yes>|<me:same>|",
        "<bot:no>|<me:same>|",
    )


def test_empty_input(spark):
    assert collect_formatted_pairs(spark, [], []) == []
