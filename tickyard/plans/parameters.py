"""Default parameter values for the named queries."""

from datetime import date, datetime

AS_OF = datetime(2025, 1, 16)
FIRST_DAY = date(2024, 12, 2)
LAST_DAY = date(2025, 1, 15)
HOLIDAYS = (date(2024, 12, 25), date(2025, 1, 1), date(2025, 1, 20))
TRAIN_BEFORE = datetime(2025, 1, 6)

DAYS_BACK = 7
CHART_SYMBOL = "QAVOLX"
SCAN_DAY = date(2025, 1, 22)
BACKFILL_START = date(2025, 1, 12)
BACKFILL_END = date(2025, 1, 24)
RESTORE_POINT = datetime(2025, 1, 13)
FAST_BARS = (3, 5, 10)
SLOW_BARS = (20, 35, 50)

# Cutoff timestamps that split each incremental job's input into two runs.
SUMMARY_SPLIT = datetime(2025, 1, 8)
BARS_SPLIT = datetime(2025, 1, 1)
