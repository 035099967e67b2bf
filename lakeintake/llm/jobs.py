"""Jobs that run the corpus operators on a directory of Parquet tables. Each reports on every row, with texts as digests.

Where SQL can express a job, ``sql/<job>.sql`` holds an equivalent DuckDB query as an independent check.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.llm import sharding, tokenization
from lakeintake.llm.byte_pairs import Vocabulary, load_vocabulary
from lakeintake.llm.collocations import mine_collocations
from lakeintake.llm.decontamination import find_benchmark_items
from lakeintake.llm.embedding_dedup import group_near_vectors
from lakeintake.llm.frames import text_bytes
from lakeintake.llm.language import fit_language_model, identify_languages
from lakeintake.llm.minhash_dedup import group_near_duplicates
from lakeintake.llm.quality import fit_quality_model, score_quality
from lakeintake.llm.quality_rules import BASE_RULES, apply_cascade, plan_cascade
from lakeintake.llm.suffix_dedup import remove_earlier_matches
from lakeintake.llm.window_dedup import remove_repeated_windows
from lakeintake.sources.tables import read_table

SQL_FOLDER = Path(__file__).parent / "sql"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(_assign_fold(5) != 0))
    held_out = _assign_fold(5).eqNullSafe(0).alias("held_out")
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding a third of the labels out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(_assign_fold(3) != 1)
    )
    return score_quality(docs, model).select(
        "doc_id", _assign_fold(3).eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails a base rule, and whether it passes all standard rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_cascade(docs, plan_cascade(docs, reported=metrics))
    return evaluated.selectExpr(
        "doc_id", *metrics, f"{' OR '.join(BASE_RULES.values())} AS base_failed", "kept"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with count ``a``, part counts ``l`` and ``r``, and total ``n``."""
    collocations = mine_collocations(read_table(spark, data_dir, "documents"))
    counts = ["count AS a", "left_count AS l", "right_count AS r", "total AS n"]
    return collocations.selectExpr(
        "lang",
        "bigint(rank)",
        "phrase",
        *counts,
        "score",
        "left_extensions",
        "right_extensions",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings that occur in an earlier document."""
    deduplicated = remove_earlier_matches(read_table(spark, data_dir, "documents"))
    span_count = "bigint(size(removed_spans)) AS n_spans"
    digest = "sha2(kept_bytes, 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", span_count, digest)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 20-word windows that occurred earlier."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 5-word shingles and a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings, using a cosine similarity of at least 0.95."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, using a 5-word shingle containment of at least 0.75."""
    matches = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_count = "bigint(size(matches)) AS n_items"
    max_containment = "coalesce(array_max(matches.containment), 0) AS containment"
    return matches.selectExpr(
        "doc_id",
        "contaminated",
        item_count,
        max_containment,
        "matches.item_id AS items",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded text."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    encoded = tokenization.encode(
        read_table(spark, data_dir, "documents"), vocabulary, and_decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards (2 regions x 2 racks x 4), and report its shard after adding a 17th."""
    tree = sharding.build_uniform_tree(2, 2, 4)
    text = text_bytes("text")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = sharding.shard_for_key(F.col("doc_id"), sharding.add_shard(tree))
    return sharding.assign_shards(manifest, tree).withColumn(
        "grown_shard", rebalanced_shard
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
