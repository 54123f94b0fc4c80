"""Message delivery reports: topic traffic, consumer lag, offset gaps and reconciliation across stages."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tickyard.functions.offsets import (
    WORD_BITS,
    count_distinct_offsets,
    aggregate_offset_bitmap,
    offset_word_index,
)
from tickyard.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    date_of_epoch_millis,
    floor_div,
    from_epoch,
)
from tickyard.landing.decode import decode_raw_messages, value_size_bytes
from tickyard.landing.recovery import is_pending, with_landed_offset
from tickyard.operators.lookup import with_is_known
from tickyard.operators.ordering import filter_with_lag
from tickyard.schemas import MESSAGE_ID, TOPIC_PARTITION, TOPICS
from tickyard.sources.tables import union_all, union_labelled

# HyperLogLog precision. Distinct counts have a relative standard error of 0.8%.
_SKETCH_BITS = 14
# Gap detection runs in buckets of 2 ** 22 offsets.
_BUCKET_BITS = 22


def topic_traffic(records: DataFrame) -> DataFrame:
    """Compute hourly and daily record count, bytes, peak rate and approximate distinct key count per topic."""
    second = floor_div(col("kafka_timestamp"), SECOND // MILLISECOND)
    # Hash the keys first, because HLL sketches ignore empty values.
    key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
    hour = second - pmod(second, lit(HOUR // SECOND))
    group_cols = ["kafka_topic", "hour"]
    is_per_second = grouping("second") == 0
    hourly_stats = (
        records.withColumns(
            {
                "second": second,
                "hour": hour,
                "key_hash": key_hash,
                "size": value_size_bytes(),
            }
        )
        .groupingSets(
            [[*group_cols, "second"], [*group_cols, "key_hash"]],
            *group_cols,
            "second",
            "key_hash",
        )
        .agg(
            when(is_per_second, count("*")).alias("records"),
            when(is_per_second, F.sum("size")).alias("bytes"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.max("records").alias("peak"),
            hll_sketch_agg("key_hash", _SKETCH_BITS).alias("keys"),
        )
    )
    periods = create_map(
        lit("hour"), "hour", lit("day"), col("hour") - pmod("hour", lit(DAY // SECOND))
    )
    return (
        hourly_stats.select("*", explode(periods).alias("grain", "start"))
        .groupBy(
            "kafka_topic",
            "grain",
            from_epoch(col("start"), SECOND).alias("period_start"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("value_bytes"),
            F.max("peak").alias("peak_per_second"),
            hll_sketch_estimate(hll_union_agg("keys", True)).alias("distinct_keys"),
        )
    )


def consumer_lag(records: DataFrame, landed_tables: Iterable[DataFrame]) -> DataFrame:
    """Compute the lag between the Kafka log and the landed rows per topic partition, in messages and milliseconds."""
    bitmap_words = (
        with_landed_offset(
            records.filter(col("kafka_topic").isin(*TOPICS)), landed_tables
        )
        .groupBy(*TOPIC_PARTITION, "landed_offset", offset_word_index())
        .agg(
            F.max("kafka_offset").alias("end_offset"),
            aggregate_offset_bitmap(is_pending()).alias("pending"),
            F.max("kafka_timestamp").alias("newest"),
            F.min(when(is_pending(), col("kafka_timestamp"))).alias("oldest_pending"),
        )
    )
    return bitmap_words.groupBy(*TOPIC_PARTITION).agg(
        F.max("end_offset").alias("end_offset"),
        F.max("landed_offset").alias("landed_offset"),
        count_distinct_offsets("pending").alias("pending_messages"),
        coalesce(F.max("newest") - F.min("oldest_pending"), lit(0)).alias("lag_ms"),
    )


def offset_gaps(tables: Iterable[DataFrame]) -> DataFrame:
    """Find offset ranges missing from all tables, between each partition's minimum and maximum offset."""
    bitmap_words = (
        union_all(table.select(*MESSAGE_ID) for table in tables)
        .groupBy(*TOPIC_PARTITION, offset_word_index())
        .agg(aggregate_offset_bitmap().alias("bits"))
    )
    # Only the first and last offset of each contiguous run in a bitmap word can be adjacent to a gap.
    run_boundaries = (
        bitmap_words.withColumns(
            {
                "firsts": expr("bits & ~shiftleft(bits, 1)"),
                "lasts": expr("bits & ~shiftrightunsigned(bits, 1)"),
            }
        )
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter("getbit(firsts | lasts, bit) = 1")
        .selectExpr(
            *TOPIC_PARTITION,
            f"offset_word * {WORD_BITS} + bit AS at",
            "getbit(firsts, bit) = 1 AS opens_run",
        )
    )
    offset = col("at")
    prev_offset = col("previous")
    follows_gap = col("opens_run") & (offset > prev_offset + 1)
    return filter_with_lag(
        run_boundaries,
        TOPIC_PARTITION,
        ["at"],
        shiftright(offset, _BUCKET_BITS),
        "at",
        follows_gap,
    ).select(
        *TOPIC_PARTITION,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
    )


def missing_messages(records: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Report one gap for each decodable record that is missing from all tables.

    Use this instead of ``offset_gaps`` for topics with non-contiguous offsets.
    """
    stored_ids = union_all(table.select(*MESSAGE_ID) for table in tables)
    missing_records = with_is_known(
        records, stored_ids, MESSAGE_ID, serial="kafka_offset"
    ).filter("NOT is_known")
    gap_exprs = [
        "kafka_offset AS first_missing",
        "kafka_offset AS last_missing",
        "1L AS missing_count",
    ]
    return (
        decode_raw_messages(missing_records)
        .selectExpr(*TOPIC_PARTITION, *gap_exprs)
        .distinct()
    )


def reconcile_stages(stages: Mapping[str, Iterable[DataFrame]]) -> DataFrame:
    """Count messages by topic, day and the stages that contain them, flagged as ``in_<stage>``."""
    stage_records = union_labelled(
        "stage", {stage: union_all(tables) for stage, tables in stages.items()}
    )
    messages = stage_records.groupBy(*MESSAGE_ID).agg(
        date_of_epoch_millis(F.min("kafka_timestamp")).alias("sent_date"),
        *(count_if(col("stage") == stage).alias(stage) for stage in stages),
    )
    stage_flags = ((col(stage) > 0).alias(f"in_{stage}") for stage in stages)
    is_duplicated = greatest(lit(0), *stages) > 1
    return messages.groupBy("kafka_topic", "sent_date", *stage_flags).agg(
        count("*").alias("messages"), count_if(is_duplicated).alias("repeated_messages")
    )
