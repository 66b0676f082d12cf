"""DuckDB reference SQL for the example ad hoc query."""

from riskloom.plans import adhoc
from riskloom.plans.views_sql import DASHBOARD_AGGREGATES

RISK_BY_INTENT = (
    f"WITH dashboard_aggregates AS ({DASHBOARD_AGGREGATES}) {adhoc.RISK_BY_INTENT}"
)
