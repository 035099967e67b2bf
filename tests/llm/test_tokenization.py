import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeintake.llm import tokenization
from lakeintake.llm.byte_pairs import load_vocabulary
from lakeintake.llm.jobs import load_standard_vocabulary
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)

# Synthetic text fragments that exercise the different pre-tokenization rules.
CHARACTERS = " \n\t'sSdlrev0.é漢😀\xa0\N{IDEOGRAPHIC SPACE}\x00\x1c\x85"
TEXT_FRAGMENTS = [
    *CHARACTERS,
    "  ",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
    "a" * 90,
    "0" * 77,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text(), max_size=3),
    st.randoms(use_true_random=True),
    st.sampled_from([8, 50, 300, 4096]),
)
def test_token_ids_match_reference_tokenizer_for_any_chunk_size(
    vocabulary, library, texts, rng, leaf_bytes
):
    texts = [
        *texts,
        *(
            "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, n_distinct), k=250))
            for n_distinct in (1, 2, 4, 20)
        ),
    ]
    actual = tokenization.encode_texts(
        vocabulary, [text.encode() for text in texts], leaf_bytes
    )
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_edge_case_and_very_long_texts_round_trip(
    spark, vocabulary, library, in_one_pass
):
    unspaced_text = generate_text(2, 30_000).replace(" ", "")
    long_texts = [
        generate_text(1, 100_000),
        unspaced_text,
        unspaced_text,
        "a" * 200_001,
        " " * 70_000 + "x",
        "<|endoftext|>" * 6000,
    ]
    rows = [*make_edge_case_corpus(), *[(None, text) for text in long_texts]]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        "token_ids",
        "decoded_text",
        "_encoding",
        "ids",
    )
    encoded = tokenization.encode(docs, vocabulary, and_decode=in_one_pass)
    result = (
        encoded if in_one_pass else tokenization.decode(encoded, vocabulary)
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded_text, row.ids) == (row.text or "", "extra")


def test_decoding_partial_utf8_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, library
):
    id_lists = [[127], [172, 253, 32], [50256, 99_999, 64], []]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -4, 64]]], "token_ids array<int>"
    )
    actual = [row.decoded_text for row in tokenization.decode(df, vocabulary).collect()]
    assert actual == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_replaces_invalid_utf8_bytes(spark, vocabulary, library):
    # Deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        tokenization.encode(docs, vocabulary).first().token_ids
        == library.encode("a�b").ids
    )


def test_handles_empty_input(spark, vocabulary):
    encoded = tokenization.encode(spark.createDataFrame([], DOCS_SCHEMA), vocabulary)
    assert not tokenization.decode(encoded, vocabulary).collect()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
