"""Five-stage pipeline from raw documents to token IDs. Part of ``lakeintake.llm``.

Each stage takes the Spark session, the output of the previous stage, and the table directory.
All stages except the last preserve their input columns. Extra columns pass through unchanged
regardless of name, and empty input produces empty output. Texts are never truncated for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.llm import tokenization
from lakeintake.llm.decontamination import find_benchmark_items
from lakeintake.llm.jobs import load_standard_vocabulary
from lakeintake.llm.language import UNDETERMINED, fit_language_model, identify_languages
from lakeintake.llm.minhash_dedup import drop_near_copies
from lakeintake.llm.suffix_dedup import remove_earlier_matches
from lakeintake.runtime import LoopState
from lakeintake.sources.sql_catalog import identifier
from lakeintake.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels in ``docs`` and drop texts that clearly match no known language.

    Null texts and texts without letters are dropped. The filter ignores a document's own label, which may be null.
    If no document is labelled, there is nothing to train on and every text containing a letter is kept.
    Duplicate rows are kept or dropped together, and rows with a null ID are classified like any other.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_pack_passthrough_columns(docs), model)
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_columns(predictions_df.where(is_known_language), docs)


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Rows with null or blank text or a null ID never count as duplicates and are kept. Rows with the same
    ID and text are reduced to one, while different texts that share an ID are kept or dropped together.
    """
    return drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents left with only whitespace.

    Texts with no duplicate passages are kept unchanged, even if null or blank. Rows with a null ID are excluded
    from matching, and rows that share an ID are not deduplicated against each other. ``n_chars`` is recomputed.
    """
    remaining_text = F.when(F.col("n_removed") == 0, F.array("text")).when(
        F.col("kept_text").rlike(r"\S"), F.array("kept_text")
    )
    # Drop rows with explode: with a filter, the optimizer would evaluate the passage removal twice per text.
    deduplicated_df = _restore_columns(
        remove_earlier_matches(_pack_passthrough_columns(docs)).withColumn(
            "text", F.explode(remaining_text)
        ),
        docs,
    )
    return deduplicated_df.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, as are all documents if there are no benchmark items. Duplicate rows
    are kept or dropped together, and rows with a null ID are checked like any other.
    """
    flagged_df = find_benchmark_items(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.where("NOT contaminated"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding reproduces its text.

    Produces one row per input row, including duplicates and rows with a null ID. Null text is treated
    as empty and has no tokens. ``doc_id`` is the only input column returned.
    """
    tokenized_df = tokenization.encode(
        docs.select("doc_id", "text"), load_standard_vocabulary(), and_decode=True
    )
    round_trip_expr = "decoded_text = coalesce(text, '') AS round_trip"
    return tokenized_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", round_trip_expr
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_first_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output in the shared directory."""
    state = LoopState()
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs, _ = state.advance(stage(spark, docs, sf_dir), F.count("*"))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of all columns except ``text``, so operators cannot overwrite them."""
    passthrough_columns = [identifier(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*passthrough_columns).alias("others"))


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from a DataFrame packed by ``_pack_passthrough_columns``."""
    return packed_df.select(
        *[
            name if name == "text" else identifier("others", name)
            for name in docs.columns
        ]
    )
