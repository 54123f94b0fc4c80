"""Versioned alert rules that can be updated without restarting the streams that use them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickyard.schemas import ALERT_THRESHOLDS
from tickyard.session import unique_subfolder
from tickyard.sources.files import Folder
from tickyard.sources.tables import empty_table, read_parquet


@dataclass(frozen=True)
class RuleStore:
    """Stores every version of the rule table, numbered from 1. Version 0 is the empty rule set."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the current version number."""
        return max(map(int, self._versions().names()), default=0)

    def read(self, version: int) -> DataFrame:
        if version == 0:
            return empty_table(self.spark, ALERT_THRESHOLDS)
        return read_parquet(
            self.spark,
            f"{self.path}/{self._versions().read_text(str(version))}",
            ALERT_THRESHOLDS,
        )

    def publish(self, rules: DataFrame) -> int:
        """Atomically replace the current rule set and return the new version number."""
        table_dir = unique_subfolder("tables", "rules")
        version = self.version() + 1
        rules.select(*ALERT_THRESHOLDS).write.parquet(f"{self.path}/{table_dir}")
        self._versions().publish_text(str(version), table_dir)
        return version

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")
