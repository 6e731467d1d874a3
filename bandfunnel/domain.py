"""Domain model shared by all jobs: event codes, KPI bands, time windows and funnels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

# Event codes of the four funnel stages; "cg" is the control group.
TARGETED = 5
CONVERTED = 15
CG = 30
CG_CONVERTED = 32

# Maps each stage's report column to its event code.
STAGES = {
    "targeted": TARGETED,
    "converted": CONVERTED,
    "cg": CG,
    "cg_converted": CG_CONVERTED,
}

KPI_NAMES = ("kpi1", "kpi2", "kpi3", "kpi4", "kpi5", "kpi6")


@dataclass(frozen=True)
class Band:
    """An inclusive range of KPI values."""

    low: float
    high: float

    @property
    def is_empty(self) -> bool:
        """Whether the band matches no values because its bounds are reversed or either is NaN."""
        return not self.low <= self.high

    @property
    def label(self) -> str:
        """The band's slab label, such as ``10.0 - 50.0``."""
        return f"{float(self.low)} - {float(self.high)}"


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range of timezone-naive timestamps. Empty if ``start`` is after ``end``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "event times carry no zone, so the ends of a window must carry none"
            )

    def whole_days(self) -> TimeWindow:
        """Return the window expanded to cover its first and last calendar days in full."""
        return TimeWindow(
            datetime.combine(self.start, time.min), datetime.combine(self.end, time.max)
        )


@dataclass(frozen=True)
class FunnelKind:
    """Counting rules for a funnel.

    Attributes:
        kpi: The KPI column that the audience band filters on.
        whole_days: Whether the window covers whole calendar days instead of exact timestamps.
        unique: Whether a consumer counts once per campaign and stage instead of once per event.
    """

    kpi: str
    whole_days: bool = False
    unique: bool = False


@dataclass(frozen=True)
class Funnel:
    """A funnel report definition: its kind, audience KPI band and event time window."""

    kind: FunnelKind
    band: Band
    window: TimeWindow

    @property
    def exact_window(self) -> TimeWindow:
        """The effective time window, expanded to whole days if ``kind.whole_days`` is set."""
        return self.window.whole_days() if self.kind.whole_days else self.window


BY_TIME = FunnelKind("kpi2")
BY_DAY = FunnelKind("kpi1", whole_days=True)
UNIQUE = FunnelKind("kpi1", unique=True)
FUNNEL_KINDS = {"by_time": BY_TIME, "by_day": BY_DAY, "unique": UNIQUE}

# Parameters of the standard reports. Distinct-consumer funnels use the wider band.
STANDARD_BAND = Band(10.0, 50.0)
WIDE_BAND = Band(2.0, 52.0)
STANDARD_WINDOW = TimeWindow(
    datetime(2014, 12, 1, 5, 36, 55), datetime(2014, 12, 15, 5, 36, 55)
)

# Attribution window: the maximum time between a contact and a conversion attributed to it.
CONVERSION_HORIZON = timedelta(days=14)
