"""Tests for ML models: deterministic output columns, holdout performance and absence of look-ahead bias."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    minutes_after_start,
    make_kafka_metadata,
    make_quote,
    run_sql,
    table,
    values,
)
from tickyard.functions.times import timestamp_literal
from tickyard.models import anomalies, direction, factors, volatility
from tickyard.plans import models as named
from tickyard.plans.sql import load_reference_metric_sql
from tickyard.plans.parameters import TRAIN_BEFORE
from tickyard.sources.tables import read_table

EXACT_METRICS = load_reference_metric_sql()
parametrize_datasets = pytest.mark.parametrize("data", ["large", "awkward", "empty"])


@pytest.fixture
def quotes(spark, data_dirs):
    return lambda data: read_table(spark, data_dirs[data], "stock_quotes")


def perturb_prices_from(quotes_df, cutoff: datetime):
    """Return the quotes with close prices perturbed at or after ``cutoff``."""
    factor = when(
        col("event_ts") >= timestamp_literal(cutoff), 1 + col("kafka_offset") % 7 / 100
    ).otherwise(1)
    return quotes_df.withColumn("close_price", col("close_price") * factor)


@parametrize_datasets
def test_direction_beats_chance_on_held_out_bars(quotes, data_dirs, data):
    result = direction.predict_direction(quotes(data), TRAIN_BEFORE)
    scored = result.scored.toArrow()
    assert_same_rows(
        scored.drop_columns("up_probability"),
        run_sql(data_dirs[data], EXACT_METRICS["next_bar_direction"]),
    )
    bars = scored.to_pandas()
    assert bars.up_probability.between(0, 1, inclusive="neither").all()
    if data == "large":
        up_count = bars.went_up.sum()
        down_count = (~bars.went_up).sum()
        auc = (
            bars.up_probability.rank()[bars.went_up].sum()
            - up_count * (up_count + 1) / 2
        ) / (up_count * down_count)
        assert auc >= 0.54
        assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_direction_has_no_lookahead_bias(quotes):
    cutoff = datetime(2025, 1, 9, 17)

    def get_scores_before_cutoff(quotes_df) -> dict:
        scored_df = direction.predict_direction(quotes_df, TRAIN_BEFORE).scored
        return {
            bar[:2]: bar.up_probability
            for bar in scored_df.collect()
            if bar.bar_start < cutoff
        }

    expected = get_scores_before_cutoff(quotes("sample"))
    assert (
        expected
        and get_scores_before_cutoff(perturb_prices_from(quotes("sample"), cutoff))
        == expected
    )


@parametrize_datasets
def test_volatility_forecast_beats_median_baseline_on_held_out_days(
    quotes, data_dirs, data
):
    result = volatility.forecast_volatility(quotes(data), TRAIN_BEFORE.date())
    scored = result.scored.toArrow()
    expected = run_sql(data_dirs[data], EXACT_METRICS["volatility_forecast"])
    assert_same_rows(
        scored.drop_columns("forecast"), expected.drop_columns("earlier_median")
    )
    predictions = scored.to_pandas()
    baseline = expected.to_pandas()
    assert predictions.forecast.between(0, math.inf, inclusive="left").all()
    if data == "large":
        mae = (predictions.forecast - predictions.realized).abs().mean()
        assert mae <= 0.95 * (baseline.earlier_median - baseline.realized).abs().mean()
        assert result.quality["mean_absolute_error"] == pytest.approx(mae)


def test_volatility_forecast_has_no_same_day_leakage(quotes):
    def get_forecasts(quotes_df) -> dict:
        scored_df = volatility.forecast_volatility(
            quotes_df, TRAIN_BEFORE.date()
        ).scored
        return {
            row[:2]: row.forecast
            for row in scored_df.collect()
            if row.trade_date <= date(2025, 1, 9)
        }

    expected = get_forecasts(quotes("sample"))
    assert expected and get_forecasts(
        perturb_prices_from(quotes("sample"), datetime(2025, 1, 9))
    ) == pytest.approx(expected)


@parametrize_datasets
def test_risk_segments_are_compact_and_ordered_by_volatility(spark, data_dirs, data):
    actual = named.symbol_risk_segments(spark, data_dirs[data]).toArrow()
    assert_same_rows(
        actual.drop_columns("segment"),
        run_sql(data_dirs[data], EXACT_METRICS["symbol_risk_segments"]),
    )
    if data != "empty":
        features = actual.to_pandas().set_index("segment").drop(columns="symbol")
        standardized = (features - features.mean()) / features.std()
        centroids = standardized.groupby("segment").mean()
        assert list(centroids.sort_values("volatility").index) == [0, 1, 2, 3]
        assert ((standardized - centroids) ** 2).to_numpy().sum() <= 0.6 * (
            standardized**2
        ).to_numpy().sum()


def test_risk_segments_do_not_depend_on_partitioning(spark, data_dirs, settings):
    expected = values(
        named.symbol_risk_segments(spark, data_dirs["sample"]), "symbol", "segment"
    )
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )
    assert (
        values(
            named.symbol_risk_segments(spark, data_dirs["sample"]), "symbol", "segment"
        )
        == expected
    )


# The large dataset has enough symbols to trigger distributed matrix multiplication in each solver iteration.
@pytest.mark.parametrize(("data", "least_symbols"), [("large", 100), ("awkward", 3)])
def test_factors_are_the_leading_eigenvectors(quotes, data_dirs, data, least_symbols):
    loadings = factors.return_factors(quotes(data)).toPandas()
    assert loadings.symbol.nunique() >= least_symbols
    returns = run_sql(data_dirs[data], EXACT_METRICS["return_factors"]).to_pandas()
    corr_matrix = (
        returns.pivot(index="bar_start", columns="symbol", values="log_return")
        .fillna(0)
        .corr()
    )
    eigenvectors = loadings.pivot(index="symbol", columns="factor", values="loading")
    eigenvalues = loadings.groupby("factor").eigenvalue.first().to_numpy()

    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(corr_matrix)[::-1][:3])
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(3))
    assert np.allclose(
        corr_matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6
    )
    assert (eigenvectors.sum() >= 0).all()


def test_factor_count_does_not_exceed_symbol_count(quotes):
    assert factors.return_factors(quotes("empty")).collect() == []
    [row] = factors.return_factors(
        quotes("awkward").where("symbol IN ('AAA', 'FLAT')")
    ).collect()
    assert tuple(row) == ("AAA", 1, pytest.approx(1), pytest.approx(1))


def compute_anomaly_scores(spark, train_quotes: list[dict], test_quotes: list[dict]):
    profiles = anomalies.fit_profiles(
        anomalies.build_quote_histograms(table(spark, "stock_quotes", train_quotes))
    )
    histograms = anomalies.build_quote_histograms(
        table(spark, "stock_quotes", train_quotes + test_quotes)
    )
    return anomalies.score_quotes(
        anomalies.compute_quote_measures(
            table(spark, "stock_quotes", test_quotes), histograms
        ),
        profiles,
    )


def test_price_jump_flags_later_quotes_without_changing_earlier_scores(spark):
    def make_flat_quotes(minutes: range, price: float) -> list[dict]:
        return [
            make_quote(
                "AAA",
                minutes_after_start(minute),
                price,
                **make_kafka_metadata(minute, sent=minutes_after_start(minute))
            )
            for minute in minutes
        ]

    train_quotes = make_flat_quotes(range(120), 100.0)
    before_jump = make_flat_quotes(range(120, 130), 100.0)
    after_jump = make_flat_quotes(range(130, 480), 150.0)
    scored_df = compute_anomaly_scores(spark, train_quotes, before_jump + after_jump)
    columns = ("kafka_offset", "anomaly_score")
    assert values(scored_df, *columns)[: len(before_jump)] == values(
        compute_anomaly_scores(spark, train_quotes, before_jump), *columns
    )
    # The new price stops being anomalous once it has been the median in two of the last three hours.
    assert values(scored_df.where("is_anomaly"), "kafka_offset") == list(
        range(130, 240)
    )


def test_detects_injected_anomalies_in_held_out_quotes(spark):
    rng = random.Random(3)

    def make_random_quote(
        minute: int, factor: float = 1, volume: int | None = None, delay: float = 0
    ) -> dict:
        price = 100 * factor * (1 + rng.gauss(0, 0.003))
        volume = volume or rng.randrange(500, 2000)
        return make_quote(
            "AAA",
            minutes_after_start(minute),
            price,
            volume=volume,
            **make_kafka_metadata(
                minute, sent=minutes_after_start(minute + delay + 0.01)
            )
        )

    train_quotes = [make_random_quote(minute) for minute in range(200)] + [
        make_random_quote(200, factor=10)
    ]
    anomalous_quotes = [
        make_random_quote(400, factor=1.1),
        make_random_quote(401, volume=10**7),
        make_random_quote(402, delay=600),
    ]
    test_quotes = (
        [make_random_quote(minute) for minute in range(201, 400)]
        + anomalous_quotes
        + [make_quote("NEW", minutes_after_start(0), 1.0)]
    )
    flagged = values(
        compute_anomaly_scores(spark, train_quotes, test_quotes).where("is_anomaly"),
        "kafka_offset",
        "cause",
    )
    assert flagged == [(400, "price"), (401, "volume"), (402, "timing")]


@parametrize_datasets
def test_every_valid_quote_gets_a_finite_anomaly_score(spark, quotes, data_dirs, data):
    scores = (
        named.quote_anomaly_scores(spark, data_dirs[data])
        .select("anomaly_score", "is_anomaly")
        .toPandas()
    )
    valid_filter = "symbol IS NOT NULL AND event_ts IS NOT NULL AND close_price > 0 AND close_price < double('inf')"
    assert len(scores) == quotes(data).where(valid_filter).count()
    assert scores.anomaly_score.between(0, math.inf, inclusive="left").all()
    if data == "large":
        assert 0 < scores.is_anomaly.mean() < 0.05
