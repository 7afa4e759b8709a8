"""Default parameters for the built-in queries."""

from datetime import date, datetime

RUN_TS = datetime(2025, 6, 30, 18, 30)
RUN_DATE = RUN_TS.date()
LOOKBACK_PERIOD = "180d"
SYMBOL = "QZEVRA"
AUDIT_TIMESTAMPS = (datetime(2024, 7, 1), datetime(2025, 1, 1), datetime(2025, 6, 1))
FIRST_SCORED_DAY = date(2025, 3, 1)
