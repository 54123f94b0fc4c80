"""Join a large DataFrame to a lookup table that has few rows per key and is usually, but not always, small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from tickyard import settings
from tickyard.functions.offsets import offset_bitmask, offset_word_index
from tickyard.session import materialize

# Only the most frequent keys are salted. Any key beyond this limit holds under 0.1% of the rows.
MAX_SALTED_KEYS = 1000
# Assumed maximum ratio of in-memory size to on-disk size.
_COMPRESSION_ALLOWANCE = 32


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or anti join that handles skewed keys.

    Unless its estimated size is tiny, the lookup table is materialized and measured. A small table is broadcast
    to avoid shuffling ``df``. Otherwise both sides are shuffled, with the most frequent keys salted.
    """
    broadcast_threshold = settings.BROADCAST_BYTES.of(df)
    if estimate_plan_bytes(lookup_df) * _COMPRESSION_ALLOWANCE > broadcast_threshold:
        lookup_df = materialize(lookup_df)
        if _measure_table_bytes(lookup_df) > broadcast_threshold:
            return _salted_join(df, lookup_df, keys, how, settings.ROWS_PER_TASK.of(df))
    return _join(df, broadcast(lookup_df), keys, how)


def with_is_known(
    df: DataFrame, known_df: DataFrame, id_cols: Sequence[str], serial: str
) -> DataFrame:
    """Add ``is_known``, which is true if ``known_df`` has a row matching on ``id_cols``.

    ``serial`` names the non-null, consecutive sequence number in ``id_cols``. Packing it into 64-bit bitmaps
    makes the lookup table up to 64 times smaller.
    """
    keys = [name for name in id_cols if name != serial]
    bitmap_df = known_df.groupBy(offset_word_index(serial), *keys).agg(
        bit_or(offset_bitmask(serial)).alias("_bits")
    )
    is_known = coalesce(
        col("_bits").bitwiseAND(offset_bitmask(serial)) != 0, lit(False)
    )
    joined_df = join_lookup(
        df.select("*", offset_word_index(serial)),
        bitmap_df,
        ["offset_word", *keys],
        "left",
    )
    return joined_df.select(*df.columns, is_known.alias("is_known"))


def prefilter_by_hash(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], lookup_count: int
) -> DataFrame:
    """Semi-join ``df`` to ``lookup_df`` on a hash of ``keys``. Hash collisions can cause rare false positives.

    If ``lookup_count`` is at most BROADCAST_HASHES, the hashes are broadcast to avoid shuffling ``df``.
    """
    key_hash = xxhash64(*keys)
    join_hint = (
        "broadcast"
        if lookup_count <= settings.BROADCAST_HASHES.of(df)
        else "shuffle_hash"
    )
    return df.join(
        lookup_df.select(key_hash.alias("_hash")).hint(join_hint),
        key_hash == col("_hash"),
        "left_semi",
    )


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes and doesn't trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _measure_table_bytes(df: DataFrame) -> int:
    row_bytes = sum(_value_bytes(df[field.name], field.dataType) for field in df.schema)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return 16 + sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value), lit(0)).cast("bigint")
    if isinstance(data_type, AtomicType):
        return lit(8)
    raise TypeError(f"A lookup table can't hold {data_type.simpleString()} values.")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_task: int,
) -> DataFrame:
    tasks_df = df.groupBy(*keys).agg(ceil(count("*") / rows_per_task).alias("_tasks"))
    hot_keys = broadcast(
        materialize(
            tasks_df.filter("_tasks > 1").orderBy(desc("_tasks")).limit(MAX_SALTED_KEYS)
        )
    )
    num_salts = coalesce("_tasks", lit(1))
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
    salted_df = _join(df, hot_keys, keys, "left").withColumn(
        "_salt", pmod(spark_partition_id(), num_salts)
    )
    replicated_df = _join(lookup_df, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join(
        salted_df.drop("_tasks"),
        replicated_df.drop("_tasks").hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
