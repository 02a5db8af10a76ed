"""Report constants and options.

Every report is parameterised by one frozen :class:`ReportConfig`. The
defaults are the fabricator's dashboard settings: a 385-day calendar, four
statuses, four order types, four regions, two type aliases and the 2017
holiday list.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# Statuses of the dense reports, in feed order.
STATUSES = ("Accepted", "Cancelled", "Fabricated", "Shipped")
# Order types of the type report, in feed order (not alphabetical).
ORDER_TYPES = ("Production", "Rework", "Color Match", "Remake")
# Regions of the region report, in feed order.
REGIONS = ("Austin", "Dallas", "Houston", "San Antonio")
# Lower-cased order types reported as Production in the type report.
TYPE_ALIASES = ("model", "pull off shelf")
# Lower-cased order type that no report counts.
SAMPLE_TYPE = "sample"
# Installation date used as "not known yet".
PLACEHOLDER_DATE = "1900-01-01"
# Company holidays: no work is done on these days.
HOLIDAYS_2017 = (
    "2017-01-02",
    "2017-05-29",
    "2017-07-03",
    "2017-07-04",
    "2017-09-04",
    "2017-11-23",
    "2017-11-24",
    "2017-12-25",
)

UNNUMBERED_MODES = ("separate", "merge")
REVERSED_RANGE_MODES = ("antisymmetric", "exclude_end")


@dataclass(frozen=True)
class ReportConfig:
    """Calendar, domains and edge-case options shared by the reports.

    ``unnumbered``: ``"separate"`` gives unnumbered (order 0) lines their own
    ``orders = 0`` row beside the numbered row of a cell; ``"merge"`` folds
    their square feet into the one row of the cell.

    ``reversed_range``: how business-day lead time treats an installation
    day before the received day. ``"antisymmetric"`` gives one minus the
    working days in ``[installed, received)``; ``"exclude_end"`` one minus
    the working days in ``(installed, received]``.
    """

    calendar_start: str = "2017-01-01"
    calendar_end: str = "2018-01-20"
    statuses: tuple[str, ...] = STATUSES
    order_types: tuple[str, ...] = ORDER_TYPES
    regions: tuple[str, ...] = REGIONS
    type_aliases: tuple[str, ...] = TYPE_ALIASES
    alias_target: str = "Production"
    sample_type: str = SAMPLE_TYPE
    placeholder_date: str = PLACEHOLDER_DATE
    holidays: tuple[str, ...] = HOLIDAYS_2017
    unnumbered: str = "separate"
    reversed_range: str = "antisymmetric"

    def __post_init__(self):
        start = _dt.date.fromisoformat(self.calendar_start)
        end = _dt.date.fromisoformat(self.calendar_end)
        if start > end:
            raise ValueError(f"calendar starts after it ends: {start} > {end}")
        if self.unnumbered not in UNNUMBERED_MODES:
            raise ValueError(f"unnumbered must be one of {UNNUMBERED_MODES}")
        if self.reversed_range not in REVERSED_RANGE_MODES:
            raise ValueError(f"reversed_range must be one of {REVERSED_RANGE_MODES}")
        for name in ("statuses", "order_types", "regions"):
            values = getattr(self, name)
            if len(set(values)) != len(values):
                raise ValueError(f"{name} repeats a value: {values}")

    @property
    def calendar_days(self) -> int:
        start = _dt.date.fromisoformat(self.calendar_start)
        end = _dt.date.fromisoformat(self.calendar_end)
        return (end - start).days + 1

    def working_holidays(self) -> tuple[_dt.date, ...]:
        """Holidays that fall on a weekday, sorted and without repeats.

        Weekend holidays change nothing, as weekends are never working days.
        """
        days = {_dt.date.fromisoformat(h) for h in self.holidays}
        return tuple(sorted(d for d in days if d.weekday() < 5))

    def with_options(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT = ReportConfig()
# The combined run covers 2017 only and applies no type aliases.
COMBINED_RUN = ReportConfig(calendar_end="2017-12-31", type_aliases=())
