"""Tests comparing operators with Python reference implementations on skewed data spread across many partitions."""

import random
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import minutes_after_start, get_physical_plan, values
from tickyard.operators import lookup, ordering
from tickyard.operators.components import connected_components
from tickyard.operators.correlation import pairwise_correlation
from tickyard.operators.ends import aggregate_first_last
from tickyard.operators.sessions import Sessionizer
from tickyard.operators.smoothing import with_exponential_average
from tickyard.settings import (
    BROADCAST_BYTES,
    BROADCAST_HASHES,
    ROWS_PER_TASK,
    TWO_PASS_BYTES,
)

pytestmark = pytest.mark.usefixtures("many_slices")

_RNG = random.Random(1)
ROWS = [
    {
        "key": _RNG.choice(["hot"] * 4 + ["a", "b", None]),
        "time": time,
        "value": _RNG.choice([None, None, 1, 2, 3]),
    }
    for time in _RNG.sample(range(5000), 600)
]


def create_df(spark, rows: list[dict]):
    arrow_table = pa.Table.from_pylist(rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def collect_by_time(df, column: str) -> dict:
    return dict(values(df, "time", column))


def compute_expected_per_key(compute) -> dict:
    """Map each row's time to ``compute(series, index)``, where ``series`` holds its key's values in time order."""
    sorted_rows = sorted(ROWS, key=lambda row: (str(row["key"]), row["time"]))
    groups = [list(rows) for _, rows in groupby(sorted_rows, lambda row: row["key"])]
    return {
        row["time"]: compute([group_row["value"] for group_row in rows], index)
        for rows in groups
        for index, row in enumerate(rows)
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 200, 10**6])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    spark, settings, how, broadcast_bytes
):
    settings({BROADCAST_BYTES.key: broadcast_bytes, ROWS_PER_TASK.key: 50})
    labels = {"hot": "H", None: "N", "unused": "U"}
    lookup_df = create_df(
        spark, [{"key": key, "label": label} for key, label in labels.items()]
    )
    joined_df = lookup.join_lookup(create_df(spark, ROWS), lookup_df, ["key"], how)
    expected_rows = [row for row in ROWS if how == "left" or row["key"] in labels]
    assert values(joined_df, "time", "label") == sorted(
        (row["time"], labels.get(row["key"])) for row in expected_rows
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (broadcast_bytes == 0)


def test_large_lookup_join_spreads_duplicate_rows_across_partitions(spark, settings):
    settings({BROADCAST_BYTES.key: 0, ROWS_PER_TASK.key: 100})
    duplicates_df = spark.range(1600, numPartitions=16).select(lit("hot").alias("key"))
    joined_df = lookup.join_lookup(
        duplicates_df, create_df(spark, [{"key": "hot", "label": "H"}]), ["key"]
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 400


@pytest.mark.parametrize(
    ("two_pass_bytes", "broadcast_hashes"), [(10**9, 100), (0, 100), (0, 1)]
)
def test_aggregate_first_last_gives_same_result_in_one_or_two_passes(
    spark, settings, two_pass_bytes, broadcast_hashes
):
    settings(
        {TWO_PASS_BYTES.key: two_pass_bytes, BROADCAST_HASHES.key: broadcast_hashes}
    )
    groups = {}
    for row in ROWS:
        groups.setdefault(row["key"], []).append((row["time"] % 7, row["time"]))
    df = create_df(spark, ROWS).withColumn("tied", col("time") % 7)
    order_cols = ["tied", "time"]
    result_df = aggregate_first_last(
        df, ["key"], first=order_cols, last=order_cols, measures={"rows": count("*")}
    )
    assert {result.key: result[1:] for result in result_df.collect()} == {
        key: (min(g), max(g), len(g)) for key, g in groups.items()
    }
    second_pass_join = (
        "BroadcastHashJoin LeftSemi"
        if broadcast_hashes == 100
        else "ShuffledHashJoin LeftSemi"
    )
    assert (second_pass_join in get_physical_plan(result_df)) == (two_pass_bytes == 0)
    assert "LeftSemi" not in get_physical_plan(
        aggregate_first_last(df, ["key"], first=order_cols, small_groups=True)
    )


def test_known_rows_are_flagged_across_bitmap_word_boundaries(spark):
    df = create_df(spark, ROWS).withColumn("serial", col("time") % 300 - 150)
    known_keys = {(row["key"], row["time"] % 300) for row in ROWS if row["value"] == 1}
    result_df = lookup.with_is_known(
        df, df.where("value = 1"), ["key", "serial"], "serial"
    )
    assert collect_by_time(result_df, "is_known") == {
        row["time"]: (row["key"], row["time"] % 300) in known_keys for row in ROWS
    }


def test_row_numbers_are_sequential_per_key(spark):
    numbered_df = ordering.with_row_number(
        create_df(spark, ROWS), ["key"], ["time"], "place"
    )
    assert collect_by_time(numbered_df, "place") == compute_expected_per_key(
        lambda _, index: index + 1
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = ordering.with_row_number(
        create_df(spark, ROWS).repartition(5), ["key"], ["time"], "place"
    )
    expected = sorted(numbered_df.collect(), key=lambda row: row.time)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect(), key=lambda row: row.time) == expected


def test_duplicate_rows_are_split_across_slices_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(
        (col("id") * 0).alias("time")
    )
    assert (
        max(
            values(
                ordering.with_range_slice(duplicates_df, ["time"])
                .groupBy(ordering.SLICE_COLUMN)
                .count(),
                "count",
            )
        )
        <= 200
    )
    assert values(
        ordering.with_row_number(duplicates_df, [], ["time"], "place"), "place"
    ) == list(range(1, 801))


def test_neighbourhoods_span_block_boundaries(spark):
    result_df = ordering.with_neighbourhood(
        create_df(spark, ROWS), ["key"], ["time"], "value", reach=3, block_rows=5
    )
    padding = [None] * 3
    assert collect_by_time(result_df, "neighbourhood") == compute_expected_per_key(
        lambda series, index: (padding + series + padding)[index : index + 7]
    )


def test_forward_fill_spans_slice_boundaries(spark):
    def get_last_non_null(series: list, index: int):
        return next((value for value in series[index::-1] if value is not None), None)

    filled_df = ordering.forward_fill(
        create_df(spark, ROWS), ["key"], ["time"], "value"
    )
    assert collect_by_time(filled_df, "value") == compute_expected_per_key(
        get_last_non_null
    )


@pytest.mark.parametrize("bucket_length", [1, 40, 10_000])
def test_filter_with_lag_detects_changes_across_buckets(spark, bucket_length):
    has_changed = ~col("value").eqNullSafe(col("previous"))
    bucket = floor(col("time") / bucket_length)
    changes_df = ordering.filter_with_lag(
        create_df(spark, ROWS), ["key"], ["time"], bucket, "value", has_changed
    )
    lag_pairs = compute_expected_per_key(
        lambda series, index: ([None, *series][index], series[index])
    )
    assert collect_by_time(changes_df, "previous") == {
        time: previous
        for time, (previous, current) in lag_pairs.items()
        if previous != current
    }


def test_session_continues_when_inactivity_equals_gap(spark):
    events_df = create_df(
        spark,
        [
            {"key": "a", "time": minutes_after_start(minute), "events": 1}
            for minute in (0, 30, 30, 60, 90.01, 100)
        ],
    )
    sessions_df = Sessionizer(
        ["key"], timedelta(minutes=30), {"events": F.sum}
    ).sessions(events_df, "time")
    assert values(sessions_df, "session_start", "session_end", "events") == [
        (minutes_after_start(0), minutes_after_start(60), 4),
        (minutes_after_start(90.01), minutes_after_start(100), 2),
    ]


@pytest.mark.parametrize("weight", [0.06, 2 / 13, 0.9])
def test_exponential_average_matches_recurrence_on_long_series(spark, weight):
    series = np.random.default_rng(1).lognormal(size=9000)
    expected = [series[0]]
    for value in series[1:]:
        expected.append(weight * value + (1 - weight) * expected[-1])
    df = spark.createDataFrame(
        pa.table(
            {"key": ["a"] * len(series), "time": range(len(series)), "value": series}
        )
    )
    smoothed_df = with_exponential_average(
        df, ["key"], col("time"), col("value"), weight, "mean"
    )
    assert list(collect_by_time(smoothed_df, "mean").values()) == pytest.approx(
        expected, rel=1e-11
    )


def test_connected_components_handles_long_chain_and_disconnected_nodes(spark):
    edges = [(node, node + 1) for node in range(4, 2000)] + [(0, 1), (2, 1), (2, 2)]
    edges_df = create_df(
        spark, [{"source": source, "target": target} for source, target in edges]
    )
    components_df = connected_components(spark.range(2001).toDF("node"), edges_df)
    actual = values(
        components_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert actual == [[0, 1, 2], [3], list(range(4, 2001))]


def test_tiled_correlation_matches_numpy(spark):
    rng = random.Random(2)
    series = {
        symbol: {hour: rng.gauss(0, 0.01) for hour in rng.sample(range(60), 25)}
        for symbol in "ABCDEFGÖa"
    }
    series["FLAT"] = dict.fromkeys(range(60), 0.1)
    series["RARE"] = {0: 0.1, 1: 0.2}
    rows = [
        {
            "symbol": symbol,
            "bar_start": minutes_after_start(60 * hour),
            "log_return": value,
        }
        for symbol, returns in series.items()
        for hour, value in returns.items()
    ]
    expected = {}
    for a, b in combinations(sorted(series), 2):
        paired_returns = np.array(
            [
                (series[a][hour], series[b][hour])
                for hour in series[a].keys() & series[b].keys()
            ]
        )
        if len(paired_returns) >= 3:
            expected[a, b, len(paired_returns)] = (
                None if "FLAT" in (a, b) else np.corrcoef(paired_returns.T)[0, 1]
            )

    pairs = pairwise_correlation(
        create_df(spark, rows), min_shared=3, block_symbols=3, chunk=timedelta(hours=16)
    ).collect()
    assert len(pairs) == len(expected)
    assert {pair[:3]: pair.correlation for pair in pairs} == pytest.approx(expected)
