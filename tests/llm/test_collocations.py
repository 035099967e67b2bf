import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeintake.llm import packets, phrase_counts
from lakeintake.llm.collocations import mine_collocations, score_phrases
from lakeintake.llm.fm_index import SEPARATOR_ID, LEFT, RIGHT, BidirectionalIndex
from lakeintake.llm.phrase_counts import count_phrases
from tests.llm.samples import (
    make_edge_case_corpus,
    to_multiset,
    generate_text,
    with_clashing_columns,
)

TEXTS_SCHEMA = "lang string, text string"


def count_all_ngrams(rows, max_words=5):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    return counts


def brute_force(rows, min_count, top_k, subsumption_percent):
    counts, by_language = count_all_ngrams(rows), {}
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= subsumption_percent * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (1000 * count * total // (a * b), split, a, b) for split, a, b in splits
        )
        by_language.setdefault(lang, []).append(
            (-score, -count, " ".join(words).encode(), left_count, right_count, total)
        )
    for lang, scored_phrases in by_language.items():
        for rank, (score, count, phrase, *other_counts) in enumerate(
            sorted(scored_phrases)[:top_k], start=1
        ):
            yield lang, rank, phrase.decode(), -count, *other_counts, -score


def corpus():
    rng = random.Random(1)
    fragments = [
        "a ",
        "A ",
        "b\t",
        "É ",
        "é ",
        "of the ",
        "New York City ",
        "x\xa0y ",
        ". ",
        ",",
        "\r\n",
        "\x0b",
        "c",
    ]
    languages = ["aa", "b b", "", None, "und"]
    rows = [
        (rng.choice(languages), "".join(rng.choices(fragments, k=n)))
        for n in range(250)
    ]
    return (
        rows
        + [("cc", text) for _, text in make_edge_case_corpus()]
        + [("dd", "?!"), rows[99], rows[99]]
    )


@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.lists(st.sampled_from([LEFT, RIGHT]), min_size=1, max_size=6),
)
def test_index_extends_phrases_left_and_right_in_any_order(word_ids, directions):
    index = BidirectionalIndex(np.array([SEPARATOR_ID, *word_ids]), len(directions))
    phrases, ngrams = index.empty_phrase(), [()]
    for size, direction in enumerate(directions, start=1):
        phrases = index.extend(phrases, direction)
        extensions = zip(
            (ngrams[parent] for parent in phrases.parents), phrases.words.tolist()
        )
        ngrams = [
            (word, *parent) if direction == LEFT else (*parent, word)
            for parent, word in extensions
        ]
        windows = (
            tuple(word_ids[start : start + size])
            for start in range(len(word_ids) - size + 1)
        )
        expected = Counter(window for window in windows if SEPARATOR_ID not in window)
        assert sorted(zip(ngrams, phrases.counts.tolist())) == sorted(expected.items())


@pytest.mark.parametrize(
    ("min_count", "max_words", "shard_bytes"), [(1, 5, 2**22), (3, 6, 900), (2, 1, 900)]
)
def test_counts_match_brute_force_regardless_of_shard_size(
    spark, min_count, max_words, shard_bytes
):
    docs_df = with_clashing_columns(
        spark.createDataFrame(corpus(), TEXTS_SCHEMA), "count", "words", "hash"
    )
    actual = count_phrases(
        docs_df, min_count, max_words, shard_bytes=shard_bytes
    ).collect()
    expected = [
        (*key, count)
        for key, count in count_all_ngrams(corpus(), max_words).items()
        if count >= min_count
    ]
    assert to_multiset(
        (lang, tuple(words), count) for lang, words, count in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("min_count", "top", "percent"), [(4, 2000, 100), (10, 25, 60)]
)
def test_collocations_match_brute_force(spark, min_count, top, percent):
    rows = [*corpus(), ("aa", generate_text(1, 150_000, "a b"))]
    result_df = mine_collocations(
        spark.createDataFrame(rows, TEXTS_SCHEMA),
        min_count,
        5,
        top,
        percent,
        shard_bytes=50_000,
    )
    actual = result_df.select(
        "lang", "rank", "phrase", "count", "left_count", "right_count", "total", "score"
    ).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force(rows, min_count, top, percent)
    )


def test_tree_aggregation_matches_for_direct_and_relayed_shuffles():
    shard = pa.record_batch(
        {"lang": ["AA"] * 50, "text": [text for _, text in corpus()[:50]]}
    )

    def get_frequent_phrases(n_buckets):
        packet_table = pa.Table.from_batches(
            phrase_counts._partition_trees(
                5, 500, np.zeros(0, np.uint64), n_buckets, [shard]
            )
        )
        if n_buckets > packets.MAX_DIRECT_BUCKETS:
            packet_table = pa.concat_tables(
                packets._merge_relay_packets("trees", group)
                for group in split_by_bucket(packet_table)
            )
        return pa.concat_tables(
            phrase_counts._aggregate_trees(2, group)
            for group in split_by_bucket(packet_table)
        ).sort_by("grown")

    def split_by_bucket(table):
        return [
            table.filter(table["bucket"].to_numpy() == bucket)
            for bucket in table["bucket"].unique().to_pylist()
        ]

    assert len(get_frequent_phrases(3)) > 100 and get_frequent_phrases(
        3
    ) == get_frequent_phrases(25_000_000)


def test_splitting_heavy_hitters_prevents_bucket_skew(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_text(seed, 100).split())
        for seed in range(400)
    ]
    docs_df = spark.createDataFrame([("AA", text) for text in texts], TEXTS_SCHEMA)

    def get_max_bucket_share(heavy_hitters):
        packet_table = pa.Table.from_batches(
            phrase_counts._partition_trees(
                5, 20_000, heavy_hitters, 40, docs_df.toArrow().to_batches()
            )
        )
        bucket_sizes = np.bincount(packet_table["bucket"], packet_table["n_records"])
        return bucket_sizes.max() / bucket_sizes.sum()

    assert (
        get_max_bucket_share(
            phrase_counts._find_heavy_hitters(docs_df, 800_000, 5, 20_000)
        )
        < 0.04
    )
    assert get_max_bucket_share(np.zeros(0, np.uint64)) > 0.25


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**16 + 7
    left_count = 3 * 10**15 + 1
    right_count = 10**16 - 1
    phrase_count = 10**15 - 3
    rows = [
        ("aa", [], total),
        ("aa", ["x"], left_count),
        ("aa", ["y"], right_count),
        ("aa", ["x", "y"], phrase_count),
    ]
    [scored] = score_phrases(
        spark.createDataFrame(rows, "lang string, words array<string>, count long")
    ).collect()
    assert (
        scored.score
        == 1000 * phrase_count * total // (left_count * right_count)
        == 2999
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [("aa", "one. word")]])
def test_returns_no_collocations_without_multiword_phrases(spark, rows):
    assert not mine_collocations(
        spark.createDataFrame(rows, TEXTS_SCHEMA), min_count=1
    ).collect()
