"""End-to-end tests for the CLI and the full deployment. All responses are synthetic."""

import logging
import uuid

import pytest

from tests.support import (
    add_file,
    minutes_after_start,
    make_quote_response,
    make_alert_rule,
    run_sql,
    make_series_bar,
    make_series_response,
    table,
    values,
)
from tickyard.cli import main
from tickyard.commands import COMMANDS, MAX_DISPLAY_ROWS
from tickyard.deployment import STAGES, Deployment
from tickyard.plans.catalog import discover_queries
from tickyard.plans.sql import load_expected_result_sql
from tickyard.schemas import ALERTS, QUOTES
from tickyard.sources.topics import FolderTopics
from tickyard.streaming.alerts import BandCrossings
from tickyard.streaming.matching import AlertMatches
from tickyard.streaming.quotes import (
    DistinctQuotes,
    LatestPrices,
    LiveBars,
    QuoteSessions,
)

# The second price exceeds its symbol's upper threshold under the default alert rules.
QUOTE_RESPONSES = [
    make_quote_response(1, '{"c": 190, "o": 200}', symbol="AAPL"),
    make_quote_response(
        7, '{"c": 210, "o": 200}', symbol="AAPL", fetched_at=minutes_after_start(1)
    ),
    make_quote_response(3, '{"c": 1}', symbol="UNTRACKED"),
]
SERIES_RESPONSES = [
    make_series_response(
        1, {"2025-01-10": make_series_bar(), "2025-01-13": make_series_bar()}
    ),
    make_series_response(2, {"2025-01-14 10:00:00": make_series_bar()}, daily=False),
]


def run(command: str, **options) -> int:
    flags = (
        f"--{name.replace('_', '-')}" + ("" if value is True else f"={value}")
        for name, value in options.items()
    )
    return main([*command.split(), *flags])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Run a deployment once and return its root directory."""
    root_dir = tmp_path_factory.mktemp("deployment")
    add_file(root_dir, "quote_responses", QUOTE_RESPONSES)
    add_file(root_dir, "series_responses", SERIES_RESPONSES)
    assert (
        run(
            "run",
            responses=root_dir / "quote_responses.parquet",
            root=root_dir,
            symbols="AAPL,MSFT",
        )
        == 0
    )
    return root_dir


def test_deployment_resumes_after_each_stage(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tickyard")
    deployment = Deployment(spark, str(tmp_path))
    rules_df = table(spark, "alert_thresholds", [make_alert_rule("AAPL", 200, 150)])
    for stages, responses in (
        (STAGES[:1], QUOTE_RESPONSES[:1]),
        (STAGES[:2], QUOTE_RESPONSES[:1]),
        (STAGES, QUOTE_RESPONSES[:2]),
        (STAGES, QUOTE_RESPONSES[:2]),
    ):
        assert (
            tuple(
                deployment.run(
                    table(spark, "quote_responses", responses), rules_df, stages
                )
            )
            == stages
        )
    assert [tuple(row) for row in deployment.latest_prices().collect()] == [
        ("AAPL", 2, 1, minutes_after_start(1), 210.0, 5.0)
    ]
    assert "Stage load succeeded" in caplog.text


def test_stage_failure_is_logged_and_aborts_run(spark, tmp_path, caplog):
    deployment = Deployment(spark, str(tmp_path))
    with pytest.raises(Exception, match="high_limit"):
        deployment.run(
            table(spark, "quote_responses", QUOTE_RESPONSES),
            table(spark, "stock_quotes", []),
        )
    assert "Stage publish failed" in caplog.text
    assert deployment.zone.landed.is_empty()


def test_stages_run_as_separate_commands(spark, root, tmp_path, capsys):
    topic_options, raw_zone_options, warehouse_options = (
        {name: tmp_path / name} for name in ("topics", "raw_zone", "warehouse")
    )
    quote_options, series_options = (
        {"responses": root / f"{name}_responses.parquet"}
        for name in ("quote", "series")
    )
    run(
        "publish-stream",
        **quote_options,
        **topic_options,
        checkpoint=tmp_path / "publish",
        symbols="AAPL",
        drain=True,
    )
    run("publish-live", **quote_options, **topic_options)
    run(
        "land",
        **topic_options,
        **raw_zone_options,
        checkpoint=tmp_path / "land",
        batch_limit=3,
        drain=True,
    )
    run(
        "load-stream",
        **raw_zone_options,
        **warehouse_options,
        checkpoint=tmp_path / "load",
        drain=True,
    )
    run("publish-daily", **series_options, **topic_options, days_back=1)
    run("publish-intraday", **series_options, **topic_options)
    run("catch-up", **topic_options, **raw_zone_options)
    run("compact", **raw_zone_options, start="2025-01-14", end="2025-01-14")
    run(
        "load", **raw_zone_options, **warehouse_options, day="2025-01-14", feed="quotes"
    )
    run("merge", **raw_zone_options, **warehouse_options)
    assert (
        run(
            "backfill",
            **raw_zone_options,
            **warehouse_options,
            start="2025-01-13",
            end="2025-01-14",
        )
        == 0
    )
    assert "2 of 2 days succeeded" in capsys.readouterr().out

    warehouse = Deployment(spark, str(tmp_path)).warehouse
    expected_sources = [
        "alpha_vantage",
        "alpha_vantage_historical",
        "finnhub",
        "finnhub",
        "finnhub",
    ]
    assert values(warehouse.table(QUOTES).read(), "data_source") == expected_sources
    assert values(
        warehouse.table(ALERTS).read(), "alert_type", "threshold", "event_ts"
    ) == [("HIGH_PRICE", 200, minutes_after_start(1))]


@pytest.mark.parametrize(
    ("command", "source", "job_type", "rows"),
    [
        ("stream-alerts", "topics", FolderTopics, 1),
        ("stream-crossings", "topics", BandCrossings, 1),
        ("stream-matches", "topics", AlertMatches, 1),
        ("stream-latest", "topics", LatestPrices, 1),
        ("stream-dedupe", "topics", DistinctQuotes, 2),
        ("stream-bars", "warehouse", LiveBars, 1),
        ("stream-sessions", "warehouse", QuoteSessions, 1),
    ],
)
def test_streaming_commands_process_deployment_output(
    spark, root, tmp_path, command, source, job_type, rows
):
    path_options = {
        source: root / source,
        "output": tmp_path / "output",
        "checkpoint": tmp_path / "state",
    }
    run(command, **path_options, batch_limit=1, drain=True)
    assert job_type(spark, str(tmp_path / "output")).read().count() == rows


def test_reports_are_written_or_printed(spark, root, tmp_path, capsys):
    def read_report(name: str):
        return spark.read.parquet(str(tmp_path / name))

    report_options = {
        "warehouse": root / "warehouse",
        "as_of": "2025-01-14T15:02:00",
        "output": tmp_path,
    }
    run("dashboard", symbol="AAPL", **report_options)
    run("health", topics=root / "topics", raw_zone=root / "raw", **report_options)
    assert values(
        read_report("overview"), "current_price", "alert_count", "band_state"
    ) == [(210, 1, "HIGH")]
    assert values(read_report("chart"), "point_no", "price") == [(1, 190), (2, 210)]
    assert values(read_report("consumer_lag"), "pending_messages") == [0, 0]
    assert (
        read_report("offset_gaps").collect()
        == read_report("unreadable_files").collect()
        == []
    )
    assert values(read_report("freshness"), "age_seconds") == [60]

    run("raw-dashboard", raw_zone=root / "raw", day="2025-01-14", output=tmp_path)
    assert values(
        read_report("quote_tiles"), "start_price", "current_price", "color"
    ) == [(190, 210, "green")]
    assert values(read_report("alert_feed"), "feed_position", "color") == [
        (1, "#ff4d4d")
    ]
    [file_path] = values(read_report("quote_tiles"), "file_path")
    run(
        "raw-dashboard",
        raw_zone=root / "raw",
        file=file_path,
        symbol="AAPL",
        output=tmp_path / "raw",
    )
    assert values(read_report("raw/chart"), "point_no", "price") == [(1, 190), (2, 210)]

    run(
        "query symbol_freshness",
        data=root / "warehouse",
        as_of="2025-01-14T15:03:00",
        output=tmp_path / "query",
    )
    assert values(read_report("query"), "age_seconds") == [120]

    run("query latest_stock_prices", data=root / "warehouse")
    run("setup", warehouse=root / "warehouse", database=f"market_{uuid.uuid4().hex}")
    run("files", source=root / "raw")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|AAPL|2025-01-1415:01:00|210.0|" in stdout
    assert "|stock_quotes|table|2|" in stdout
    assert "feed=alerts/year=2025/month=01/day=14" in stdout


def test_maintenance_commands_write_expected_tables(spark, root, tmp_path):
    run("replay", warehouse=root / "warehouse", topics=tmp_path / "replayed")
    run("dead-letters", topics=tmp_path / "replayed", output=tmp_path / "dead")
    run(
        "migrate",
        source=root / "raw/feed=alerts",
        output=tmp_path / "migrated",
        feed="alerts",
    )
    run(
        "import-table",
        source=tmp_path / "migrated",
        warehouse=tmp_path / "imported",
        feed="alerts",
    )
    run("refresh-summary", warehouse=root / "warehouse", output=tmp_path / "summary")
    run(
        "upsert-bars",
        responses=root / "series_responses.parquet",
        output=tmp_path / "bars",
    )
    run("set-rules", rule_book=tmp_path / "rules")
    alert_options = {
        "rule_book": tmp_path / "rules",
        "output": tmp_path / "alerts",
        "checkpoint": tmp_path / "state",
    }
    run("stream-alerts", topics=root / "topics", **alert_options, drain=True)
    source_options = {
        "source": root / "warehouse",
        "raw_zone": root / "raw",
        "topics": root / "topics",
    }
    run(
        "recover",
        **source_options,
        warehouse=tmp_path / "rebuilt",
        restore_point="2025-01-01",
    )
    run("repack", source=root / "warehouse", warehouse=tmp_path / "packed")
    reader = spark.read.schema("symbol string").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    expected_counts = {
        "replayed": 2,
        "dead": 0,
        "migrated": 1,
        "imported": 1,
        "summary": 1,
        "bars": 2,
    }
    expected_counts |= {
        "alerts": 1,
        "rebuilt": 2,
        "packed/stock_quotes.parquet": 2,
        "packed/load_log": 2,
    }
    assert {
        name: reader.parquet(str(tmp_path / name)).count() for name in expected_counts
    } == expected_counts


def test_persists_all_rejections_and_writes_long_report_in_full(
    spark, data_dirs, tmp_path, capsys
):
    for _ in range(2):
        run(
            "publish-daily",
            responses=f"{data_dirs['large']}/series_responses.parquet",
            topics=tmp_path,
        )
    report_path = capsys.readouterr().out.rpartition("All rows are in ")[2].strip()
    outcomes_pdf = run_sql(
        data_dirs["large"], load_expected_result_sql()["series_response_outcomes"]
    ).to_pandas()
    rejected_ids = sorted(
        outcomes_pdf.query(
            "series_kind == 'TIME_SERIES_DAILY' and outcome != 'accepted'"
        ).response_id
    )
    assert len(rejected_ids) > MAX_DISPLAY_ROWS
    for path in (report_path, str(tmp_path / "_rejected")):
        assert values(spark.read.parquet(path), "response_id") == rejected_ids


def test_help_lists_every_command_and_query(capsys):
    for command in ([], ["query"], ["query", "feed_availability"]):
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_queries())
    assert all(command.__name__.replace("_", "-") in stdout for command in COMMANDS)
