"""Streaming live quote producer that resolves each poll once, even when its responses span micro-batches."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    greatest,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickyard.feeds.live import (
    QUOTE_CANDIDATE_TYPE,
    PRIMARY_PROVIDER,
    build_quote_candidate,
    extract_selected_quotes,
    parse_responses,
    publish_quotes,
)
from tickyard.functions.offsets import offset_block_index
from tickyard.session import materialize
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.layout import TableLayout
from tickyard.sources.topics import Topics
from tickyard.streaming import runner

PUBLISH_INTERVAL = timedelta(seconds=5)

# Per-poll state: each provider's first valid response, and the response ID of the primary's first failure.
_POLL_RESPONSES_SCHEMA = {
    "primary": QUOTE_CANDIDATE_TYPE,
    "fallback": QUOTE_CANDIDATE_TYPE,
    "failure": "bigint",
}
_POLL_SCHEMA = {
    "poll_id": "bigint",
    **_POLL_RESPONSES_SCHEMA,
    "answer": QUOTE_CANDIDATE_TYPE,
    "block": "bigint",
}
_POLLS_PER_STEP = 4096


@dataclass(frozen=True)
class LiveProducer:
    """Publishes each poll's quote and alert in the micro-batch that resolves the poll.

    A poll resolves to the primary provider's valid response or, once the primary has failed, to the fallback's first
    valid response, whichever becomes eligible first. It stays pending with no timeout, and responses that arrive after
    it resolves are ignored. Because poll state never expires, it is stored in a table at ``path`` rather than in
    Spark's state store. Each batch reads only the partitions that contain its own polls.
    """

    spark: SparkSession
    path: str

    def start(
        self,
        responses: DataFrame,
        rules: DataFrame,
        topics: Topics,
        checkpoint: str,
        every: timedelta | None = PUBLISH_INTERVAL,
    ) -> StreamingQuery:
        """Start consuming responses, which must arrive in ``response_id`` order within each poll."""
        is_primary = col("provider") == PRIMARY_PROVIDER
        parsed_responses = parse_responses(responses).select(
            "poll_id",
            when(is_primary, build_quote_candidate()).alias("primary"),
            when(~is_primary, build_quote_candidate()).alias("fallback"),
            when(is_primary & isnull("price"), col("response_id")).alias("failure"),
            offset_block_index("poll_id").alias("block"),
        )
        return runner.start(
            parsed_responses, partial(self._write, rules, topics), checkpoint, every
        )

    def _polls(self) -> AppendTable:
        layout = TableLayout(
            {**_POLL_SCHEMA, "batch_key": "string"}, ["block"], sort_by=["poll_id"]
        )
        return AppendTable(
            self.spark,
            self.path,
            layout,
            ["poll_id"],
            "poll_id",
            clock_step=_POLLS_PER_STEP,
        )

    def _write(
        self,
        rules: DataFrame,
        topics: Topics,
        parsed_responses: DataFrame,
        batch: MicroBatch,
    ) -> None:
        first_response_aggs = [
            F.min(name).alias(name) for name in _POLL_RESPONSES_SCHEMA
        ]
        polls = parsed_responses.groupBy("poll_id", "block").agg(*first_response_aggs)
        if not self._polls().is_empty():
            polls = materialize(polls)
            prev_state = (
                self._polls()
                .stored_near(polls)[0]
                .filter(col("batch_key") != batch.key)
            )
            is_open = (bool_or(isnull("batch_key")) & bool_and(isnull("answer"))).alias(
                "is_open"
            )
            combined_state = polls.unionByName(prev_state, allowMissingColumns=True)
            polls = (
                combined_state.groupBy("poll_id", "block")
                .agg(*first_response_aggs, is_open)
                .filter("is_open")
            )
        can_fail_over = isnotnull("failure") & isnotnull("fallback")
        primary_before_failover = col("primary.response_id") < greatest(
            "failure", "fallback.response_id"
        )
        selected_quote = when(
            ~can_fail_over | primary_before_failover, col("primary")
        ).otherwise(col("fallback"))
        polls = materialize(
            polls.withColumn("answer", selected_quote).select(*_POLL_SCHEMA)
        )
        self._polls().append_batch(polls, batch)
        publish_quotes(
            extract_selected_quotes(polls.dropna(subset="answer")), rules, topics
        )
