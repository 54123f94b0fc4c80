"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    length,
    lit,
    octet_length,
    size,
    struct,
)

from tickyard.llm.decontamination import find_contamination
from tickyard.llm.documents import document_key, read_corpus_table
from tickyard.llm.extraction import extract_main_text
from tickyard.llm.jaccard_join import SimilarityConfig, compute_similarity_classes
from tickyard.llm.language import LanguageModel
from tickyard.llm.mixing import mix_sources
from tickyard.llm.quality_model import QualityModel
from tickyard.llm.quality_rules import apply_rules
from tickyard.llm.sharding import shuffle_into_shards
from tickyard.llm.token_counts import count_tokens
from tickyard.llm.toxicity import ToxicityModel
from tickyard.operators.lookup import join_lookup
from tickyard.session import scratch_folder

SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
DECISION_SCORE = 0.3
# Storage overhead per document, in addition to its text.
_RECORD_BYTES = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _score_holdout(
    spark: SparkSession, data_dir: str, model_cls, label_col: str, held_out: Column
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    predicted = (col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return (
        model_cls.fit(docs, labels)
        .score(docs)
        .select("doc_id", held_out, "score", predicted)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the match position and similarity."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at 85% Jaccard similarity on 4-word shingles."""
    return compute_similarity_classes(
        _read_documents(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions, training on 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out,
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, one line per block."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with 20% of the labels held out from training."""
    return _score_holdout(spark, data_dir, QualityModel, "quality", _in_fold(0, 5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with 25% of the labels held out from training."""
    return _score_holdout(spark, data_dir, ToxicityModel, "toxic", _in_fold(2, 4))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of document positions, sizes and checksums for 24 shuffled shards balanced by row count."""
    return shuffle_into_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + _RECORD_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document in a corpus-sized mix, with its source's size and target."""
    mix = mix_sources(_read_documents(spark, data_dir), SOURCE_WEIGHTS, shards=SHARDS)
    # Use a struct as the join key so that null sources still match.
    sampled_by_doc = mix.rows.groupBy(
        struct(document_key(), "source").alias("document")
    )
    joined = (
        join_lookup(mix.sizes, mix.targets, ["source"])
        .withColumn("document", struct("key", "source"))
        .join(
            sampled_by_doc.agg(size(collect_set("epoch")).alias("times")),
            "document",
            "left",
        )
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(times, 0) AS taken",
        "source",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = "", cache: str = ""
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window.

    ``tokenizer`` defaults to a file in the TOKENIZER_DIR directory. ``cache`` is a directory that persists counts
    across runs; a new one is created if it is omitted.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer,
        cache or scratch_folder(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


QUERIES = (
    quality_verdicts,
    near_duplicate_classes,
    benchmark_leaks,
    document_languages,
    page_main_texts,
    quality_scores,
    toxicity_scores,
    document_token_counts,
    source_mix,
    document_shards,
)
