"""Equivalent DuckDB SQL for ``live_panels``, run against the static tables."""

from swipewatch.plans.dashboard_sql import (
    AMOUNT_RANGE,
    FLAGGED_AMOUNT_RANGE,
    STEP_START,
)
from swipewatch.sources.tables_sql import STORE

STREAM_COUNTS_OVER_TIME = f"""
SELECT {STEP_START} AS t, count(*) AS transactions, sum(fraud_prediction)::BIGINT AS frauds FROM ({STORE}) GROUP BY 1
"""

STREAM_AMOUNT_HISTOGRAMS = f"""
WITH recent AS (FROM ({STORE}) QUALIFY inserted_at >= max(inserted_at) OVER () - INTERVAL 3 HOUR)
SELECT 'amounts' AS panel, {AMOUNT_RANGE} AS log_range, count(*) AS transactions FROM recent GROUP BY 2
UNION ALL
SELECT 'flagged_amounts', {FLAGGED_AMOUNT_RANGE}, count(*) FROM recent WHERE fraud_prediction = 1 GROUP BY 2
"""
