"""Result type for models evaluated on a time-based holdout set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class HoldoutResult:
    """Scored holdout rows and their evaluation metrics. Metric values are None if the holdout set is empty."""

    scored: DataFrame
    quality: dict[str, float | None]
