"""End-to-end pipeline from provider responses through the topics and raw zone into the warehouse."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tickyard.feeds.live import publish_live_quotes
from tickyard.schemas import ALERTS, QUOTES
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.topics import FolderTopics
from tickyard.streaming.ingest import start_landing, start_loading
from tickyard.streaming.runner import await_queries
from tickyard.warehouse.store import Warehouse
from tickyard.warehouse.views import latest_prices

log = logging.getLogger(__name__)

STAGES = ("publish", "land", "load")


@dataclass(frozen=True)
class Deployment:
    """A pipeline whose topics, raw zone, warehouse and checkpoints share one root directory.

    Every stage is idempotent and skips completed work, so an interrupted run can safely be restarted.
    """

    spark: SparkSession
    path: str

    @property
    def topics(self) -> FolderTopics:
        return FolderTopics(self.spark, f"{self.path}/topics")

    @property
    def zone(self) -> RawZone:
        return RawZone(self.spark, f"{self.path}/raw")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.path}/warehouse")

    def run(
        self, responses: DataFrame, rules: DataFrame, stages: Sequence[str] = STAGES
    ) -> dict[str, float]:
        """Run the stages in order, log their status and return each stage's duration in seconds."""
        publish = partial(publish_live_quotes, responses, rules, self.topics)
        jobs = dict(zip(STAGES, (publish, self._land, self._load)))
        durations = {}
        for stage in stages:
            start_time = time.monotonic()
            try:
                jobs[stage]()
            except Exception:
                log.error("Stage %s failed; later stages were not started", stage)
                raise
            durations[stage] = time.monotonic() - start_time
            log.info("Stage %s succeeded in %.1f s", stage, durations[stage])
        return durations

    def _land(self) -> None:
        await_queries(
            start_landing(
                self.topics.read_stream(),
                self.zone,
                f"{self.path}/checkpoints/land",
                every=None,
            )
        )

    def _load(self) -> None:
        await_queries(
            start_loading(
                self.zone, self.warehouse, f"{self.path}/checkpoints/load", every=None
            )
        )

    def latest_prices(self) -> DataFrame:
        """Return the latest price, quote count and alert count for each symbol in the warehouse."""
        quotes = self.warehouse.table(QUOTES).read()
        alerts = self.warehouse.table(ALERTS).read()
        counts = (
            quotes.select("symbol", lit(True).alias("is_quote"))
            .union(alerts.select("symbol", lit(False)))
            .groupBy("symbol")
            .agg(
                count_if("is_quote").alias("quote_count"),
                count_if(~col("is_quote")).alias("alert_count"),
            )
        )
        return counts.join(latest_prices(quotes), "symbol").select(
            *counts.columns, "event_ts", "current_price", "daily_change_pct"
        )
