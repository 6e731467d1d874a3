"""Consumer KPI and marketing campaign analytics on PySpark."""

from bandfunnel.domain import (
    BY_DAY,
    BY_TIME,
    UNIQUE,
    Band,
    Funnel,
    FunnelKind,
    TimeWindow,
)

__all__ = ["BY_DAY", "BY_TIME", "UNIQUE", "Band", "Funnel", "FunnelKind", "TimeWindow"]
