"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve the
input columns. Every stage accepts empty input, nulls in any column and extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tickyard.llm.decontamination import drop_contaminated
from tickyard.llm.documents import read_corpus_table
from tickyard.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tickyard.llm.mixing import mix_sources
from tickyard.llm.quality_rules import drop_low_quality
from tickyard.llm.queries import SHARDS, SOURCE_WEIGHTS
from tickyard.llm.sharding import shuffle_into_shards
from tickyard.session import materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (Jaccard similarity >= 80% on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving total size. Each document appears zero to three times."""
    packed_df = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    return mix_sources(packed_df, SOURCE_WEIGHTS, shards=SHARDS).rows.select(
        "document.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a random ``shard`` and ``slot``, balancing row counts across shards."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
