"""Helpers for reading corpus tables and for filtering and sampling documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(col_name: str = "text") -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return the document id or, if it is null, a surrogate key hashed from the text, above the usual id range."""
    surrogate_key = shiftrightunsigned(xxhash64(sanitize_text()), 2).bitwiseOR(
        lit(1 << 62)
    )
    return coalesce(doc_id(), surrogate_key).alias("key")


def with_keys_as_ids(docs_df: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with ``document_key`` so that results can be joined back to every document."""
    return docs_df.withColumn("doc_id", document_key())


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / lit(float(1 << 53))


def semi_join_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is in the single-column ``keys_df``."""
    return _flag_key_membership(docs_df, keys_df).filter("listed").select("row.*")


def anti_join_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the single-column ``keys_df``."""
    return _flag_key_membership(docs_df, keys_df).filter("NOT listed").select("row.*")


def _flag_key_membership(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Flag key membership using 64-bit bitmasks. Text is not shuffled if the masks are small enough to broadcast."""
    word_idx = shiftright("key", 6).alias("word")
    key_bit = expr("shiftleft(1L, CAST(key & 63 AS INT))")
    masks_df = keys_df.toDF("key").groupBy(word_idx).agg(bit_or(key_bit).alias("mask"))
    keyed_df = docs_df.select(struct("*").alias("row"), document_key()).select(
        "*", word_idx
    )
    is_member = coalesce(col("mask").bitwiseAND(key_bit) != 0, lit(False))
    return join_lookup(keyed_df, masks_df, ["word"], "left").select(
        "row", is_member.alias("listed")
    )


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``. Nulls are dropped, and conflicting labels resolve to 1."""
    valid_df = labels_df.select(
        doc_id(), (col("label").cast("double") > 0).cast("int").alias("label")
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_training_data(
    docs_df: DataFrame, candidates_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of ``candidates_df`` and join in their document ``text``.

    ``candidates_df`` must have one row per ``doc_id``. If an id has several texts, the lexicographic minimum is used.
    """
    matched_df = materialize_as_parquet(
        candidates_df.join(docs_df.select(doc_id()), "doc_id", "left_semi"),
        "candidates",
    )
    sample_key = hash_to_unit_interval("doc_id", lit(seed))
    prefiltered_df = matched_df.filter(
        sample_key * matched_df.count() < 2 * max_rows + 100
    )
    sample_df = broadcast(prefiltered_df.orderBy(sample_key, "doc_id").limit(max_rows))
    texts_df = docs_df.select(doc_id(), "text").join(sample_df, "doc_id")
    return materialize_as_parquet(
        texts_df.groupBy(*candidates_df.columns).agg(
            F.min(sanitize_text()).alias("text")
        ),
        "sample",
    )
