"""Sessionize events by key using an inactivity gap."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickyard.functions.times import period_start


@dataclass(frozen=True)
class Sessionizer:
    """Aggregates events into one row per session, with keys, session_start, session_end and measures.

    ``measures`` maps each column to an aggregate that can also merge partial results, such as sum, min or max.
    """

    keys: Sequence[str]
    gap: timedelta
    measures: Mapping[str, Callable[[str], Column]]

    def sessions(self, events: DataFrame, time_col: str) -> DataFrame:
        """Group events into sessions.

        Events in the same tumbling window of length ``gap`` always share a session. They are pre-aggregated
        before the shuffle, so the sort handles at most one row per key and window, regardless of event volume.
        """
        partial_sessions = (
            events.withColumn("_period", period_start(time_col, self.gap))
            .groupBy(*self.keys, "_period")
            .agg(*self._aggregates(time_col, time_col))
        )
        return self.merge(partial_sessions)

    def merge(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``gap`` apart."""
        window = Window.partitionBy(*self.keys).orderBy("session_start", "session_end")
        max_prior_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "_opens", col("session_start") > max_prior_end + lit(self.gap)
            )
            .withColumn("_session", count_if("_opens").over(window))
            .groupBy(*self.keys, "_session")
            .agg(*self._aggregates("session_start", "session_end"))
            .drop("_session")
        )

    def _aggregates(self, start_col: str, end_col: str) -> list[Column]:
        measure_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in self.measures.items()
        ]
        return [
            F.min(start_col).alias("session_start"),
            F.max(end_col).alias("session_end"),
            *measure_exprs,
        ]
