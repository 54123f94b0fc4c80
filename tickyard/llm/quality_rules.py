"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Typical word lengths and symbol ratios differ between German and English, or between forums and code. Each signal is
therefore summarised per language and source in a quantile sketch (DDSketch: counts in logarithmic buckets, merged
by addition), and a document fails if it lies far outside its group's quartiles. The allowed distance is based on
the spread of the group's inliers, so extreme outliers cannot widen the thresholds.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    equal_null,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tickyard.llm.documents import (
    WORD_PATTERN,
    doc_id,
    sanitize_text,
    with_keys_as_ids,
    anti_join_keys,
)
from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_SYMBOL_PATTERN = "[#*$%&|<>]"
_GROUP_KEYS = ("lang", "source")
# Sketch quantiles have at most 2% relative error. Values below _MIN_VALUE share a bucket with zero.
_BUCKET_RATIO = 1.02
_MIN_VALUE = 1e-4
# Fraction of a group's inliers trimmed from each tail when computing its spread.
_TAIL_FRACTION = 0.01


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``least_spread`` keeps the outer limits apart when the interquartile range is near 0."""

    name: str
    part: str
    whole: str
    least_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.0, low_is_bad=True),
    Signal("symbols", "n_symbols", "n_words", 0.05),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.17),
    Signal("stutter", "n_stutter_words", "n_words", 0.07),
    Signal("capitals", "n_capitals", "word_chars", 0.1),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's text metrics with its ``doc_id``, ``lang`` and ``source``. Null text is treated as empty.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_stutter_words`` counts words
    equal to the previous word. ``n_repeat_words`` counts words covered by 8-grams that occur more than once.
    N-grams are compared by their 64-bit hashes.
    """
    passthrough_cols = ["doc_id", *_GROUP_KEYS]
    texts = docs.select(
        doc_id(), *(col(name).cast("string") for name in _GROUP_KEYS), sanitize_text()
    )
    parsed = texts.select(
        *passthrough_cols,
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count("text", lit(r"\p{Lu}")).alias("n_capitals"),
    )
    ngrams = parsed.withColumn("windows", col("words"))
    for width in (1, 2, 4):
        ngrams = ngrams.withColumn(
            "windows", _zip_with_offset(col("windows"), width, xxhash64)
        )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows"), 8),
        "n_lines": size("lines"),
        "n_stutter_words": size(
            array_remove(_zip_with_offset(col("words"), 1, equal_null), False)
        ),
        "n_capitals": col("n_capitals"),
    }
    return ngrams.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _zip_with_offset(items: Column, offset: int, combine) -> Column:
    """Combine each array element with the element ``offset`` positions after it."""
    count = greatest(size(items) - offset, lit(0))
    return zip_with(
        F.slice(items, 1, count),
        F.slice(items, offset + 1, count),
        lambda a, b: combine(a, b),
    )


def _count_repeated_words(ngrams: Column, width: int) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, index - 1)["hash"],
                get(sorted_ngrams, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        new_words = least(lit(width), start + width - acc["end"])
        return struct(
            (acc["words"] + new_words).alias("words"), (start + width).alias("end")
        )

    indexed = transform(
        ngrams, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    # Bind the sorted array to a lambda variable so it is sorted once rather than once per n-gram.
    starts = transform(array(sort_array(indexed)), find_duplicate_starts)[0]
    covered = aggregate(
        starts, struct(lit(0).alias("words"), lit(0).alias("end")), add_coverage
    )["words"]
    return when(size(array_distinct(ngrams)) < size(ngrams), covered).otherwise(0)


def build_sketch(metrics: DataFrame) -> DataFrame:
    """Count ``docs`` per language, source, signal and bucket. Sketches can be merged with a union."""

    def to_bucket(signal: Signal) -> Column:
        index = ceil(
            log(greatest(signal.value(), lit(_MIN_VALUE))) / math.log(_BUCKET_RATIO)
        )
        return struct(lit(signal.name).alias("signal"), index.alias("bucket"))

    buckets = metrics.filter("n_words > 0").select(
        *_GROUP_KEYS, inline(array(*map(to_bucket, SIGNALS)))
    )
    return buckets.groupBy(*_GROUP_KEYS, "signal", "bucket").agg(
        F.count("*").alias("docs")
    )


def compute_thresholds(
    sketches: DataFrame, reach: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Compute each signal's ``limits`` per language and source, at ``reach`` times its spread beyond the quartiles.

    The ``outer`` limits use the larger of the interquartile range and ``least_spread`` as the spread. Values within
    them are inliers, and the range between their 1st and 99th percentiles is used to tighten the group's limits.

    A group with fewer than ``min_group_docs`` documents falls back to the merged sketch for its language, or to the
    corpus-wide sketch if that is also too small.
    """
    levels = [["signal", "bucket", *_GROUP_KEYS[:num_keys]] for num_keys in (2, 1, 0)]
    merged = sketches.groupingSets(levels, *levels[0]).agg(
        F.sum("docs").alias("docs"), grouping_id().alias("level")
    )
    window = Window.partitionBy("level", *_GROUP_KEYS, "signal")
    bucket_value = F.pow(lit(_BUCKET_RATIO), "bucket")

    def quantile(count_col: str, q: float) -> Column:
        return F.min(
            when(
                col(f"{count_col}_rank") >= q * col(f"{count_col}_total"), bucket_value
            )
        )

    def compute_ranks(count_col: str) -> dict[str, Column]:
        return {
            f"{count_col}_rank": F.sum(count_col).over(window.orderBy("bucket")),
            f"{count_col}_total": F.sum(count_col).over(window),
        }

    def get_signal_attr(name: str) -> Column:
        return coalesce(
            *(
                when(col("signal") == signal.name, getattr(signal, name))
                for signal in SIGNALS
            )
        )

    def compute_limits(spread: Column) -> Column:
        low = when(
            get_signal_attr("low_is_bad"), col("lower") - reach * spread
        ).otherwise(0.0)
        return struct(low.alias("low"), (col("upper") + reach * spread).alias("high"))

    def pivot_by_signal(column: Column) -> list[Column]:
        return [
            F.max(when(col("signal") == signal.name, column)).alias(signal.name)
            for signal in SIGNALS
        ]

    outer_spread = greatest(
        col("upper") - col("lower"), get_signal_attr("least_spread")
    )
    outer = compute_limits(outer_spread)
    spreads = (
        merged.withColumns(compute_ranks("docs"))
        .withColumns(
            {
                "lower": quantile("docs", 0.25).over(window),
                "upper": quantile("docs", 0.75).over(window),
            }
        )
        .withColumn(
            "usual",
            when(bucket_value.between(outer["low"], outer["high"]), col("docs")),
        )
        .withColumns(compute_ranks("usual"))
        .groupBy("level", *_GROUP_KEYS, "signal", "lower", "upper")
        .agg(
            F.sum("docs").alias("docs"),
            (
                quantile("usual", 1 - _TAIL_FRACTION)
                - quantile("usual", _TAIL_FRACTION)
            ).alias("spread"),
        )
    )
    limits = struct(
        *pivot_by_signal(compute_limits(least("spread", outer_spread))),
        struct(*pivot_by_signal(outer)).alias("outer"),
    )
    thresholds = spreads.groupBy("level", *_GROUP_KEYS).agg(
        F.max("docs").alias("docs"), limits.alias("limits")
    )
    thresholds = materialize_as_parquet(
        thresholds.withColumn("corpus", lit(0)), "fences"
    )
    valid_limits = when(col("docs") >= min_group_docs, col("limits"))
    groups = thresholds.filter("level = 0").select(
        *_GROUP_KEYS, "corpus", valid_limits.alias("own")
    )
    groups = join_lookup(
        groups,
        thresholds.filter("level = 1").select(
            "lang", valid_limits.alias("of_language")
        ),
        ["lang"],
    )
    groups = join_lookup(
        groups, thresholds.filter("level = 3").select("corpus", "limits"), ["corpus"]
    )
    return groups.select(
        *_GROUP_KEYS, coalesce("own", "of_language", "limits").alias("limits")
    )


def apply_rules(
    docs: DataFrame, reach: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns, ``base_failed``, ``failed_signals`` and ``kept`` per input row.

    A text fails regardless of its group if it is null or empty, has fewer than 20 words, or has over 30% of its words
    in repeated n-grams. A null language or source forms its own group, limits are inclusive, and duplicate rows are
    counted individually. A single symbol or line can skew a short text's ratio, so a text may exceed its group's
    limits by ``reach`` occurrences, but never the outer limits. The texts are read once and never shuffled.
    """
    metrics = materialize_as_parquet(compute_text_metrics(docs), "measures")
    thresholds = materialize_as_parquet(
        compute_thresholds(build_sketch(metrics), reach, min_group_docs), "thresholds"
    )

    def check_signal(signal: Signal) -> Column:
        inner = col("limits")[signal.name]
        outer = col("limits")["outer"][signal.name]
        tolerance = try_divide(lit(reach), signal.whole)
        low = greatest(inner["low"] - tolerance, outer["low"])
        high = least(inner["high"] + tolerance, outer["high"])
        return when(~signal.value().between(low, high), lit(signal.name))

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    results = join_lookup(metrics, thresholds, _GROUP_KEYS, "left").select(
        *metrics.columns,
        ((col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
        array_compact(array(*map(check_signal, SIGNALS))).alias("failed_signals"),
    )
    return results.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def drop_low_quality(
    docs: DataFrame, reach: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Return the documents that pass ``apply_rules``, with all their columns.

    If a row fails, all rows with the same id are dropped. Rows without an id are keyed by their text.
    """
    results = apply_rules(with_keys_as_ids(docs), reach, min_group_docs)
    return anti_join_keys(docs, results.filter("NOT kept").select("doc_id"))
