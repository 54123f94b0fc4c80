"""Provider reports: availability, failover, API call volume and rate limiting."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tickyard.feeds.live import PRIMARY_PROVIDER, parse_responses
from tickyard.feeds.series import HISTORY_PROVIDER, RATE_LIMIT_KEY
from tickyard.functions.times import HOUR, MINUTE, period_start
from tickyard.operators.parsing import JsonObject


def _is_too_many_requests() -> Column:
    return col("http_status") == HTTPStatus.TOO_MANY_REQUESTS.value


def failover_rates(responses: DataFrame) -> DataFrame:
    """Count the polls per hour that succeeded on the primary provider, succeeded on the fallback, or failed."""
    has_price = col("price").isNotNull()
    return (
        parse_responses(responses)
        .groupBy("poll_id")
        .agg(
            F.min("fetched_at").alias("polled_at"),
            bool_or(has_price).alias("served"),
            bool_or(has_price & (col("provider") == PRIMARY_PROVIDER)).alias(
                "by_primary"
            ),
            bool_or(_is_too_many_requests()).alias("rate_limited"),
        )
        .withColumn("poll_hour", period_start("polled_at", HOUR))
        .groupBy("poll_hour")
        .agg(
            count("*").alias("polls"),
            count_if("by_primary").alias("primary_polls"),
            count_if(col("served") & ~col("by_primary")).alias("fallback_polls"),
            count_if(~col("served")).alias("failed_polls"),
            count_if("rate_limited").alias("rate_limited_polls"),
            (count_if("served") / count("*")).alias("availability"),
        )
    )


def call_rates(quote_responses: DataFrame, series_responses: DataFrame) -> DataFrame:
    """Compute total calls, peak calls per minute and rate-limit counts per provider and day.

    A call is rate limited if its HTTP status is 429, or if its body has code 429 or contains ``RATE_LIMIT_KEY``.
    """
    calls = quote_responses.unionByName(
        series_responses.withColumn("provider", lit(HISTORY_PROVIDER)), True
    )
    # Parse as a variant so that the key is detected even when its value is JSON null.
    body = JsonObject(col("body"), {"code": "double", RATE_LIMIT_KEY: "variant"})
    has_rate_limit_body = (
        body.number("code") == HTTPStatus.TOO_MANY_REQUESTS.value
    ) | body[RATE_LIMIT_KEY].isNotNull()
    return (
        body.parse(calls)
        .select(
            "provider",
            "fetched_at",
            (_is_too_many_requests() | has_rate_limit_body).alias("is_limited"),
        )
        .withColumn("minute", period_start("fetched_at", MINUTE))
        .groupBy("provider", "minute")
        .agg(count("*").alias("calls"), count_if("is_limited").alias("limited"))
        .groupBy("provider", col("minute").cast("date").alias("call_date"))
        .agg(
            F.sum("calls").alias("calls"),
            F.max("calls").alias("peak_per_minute"),
            F.sum("limited").alias("limited_calls"),
            count_if(col("limited") > 0).alias("limited_minutes"),
        )
    )
