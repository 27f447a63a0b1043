"""Report parameters: the period, the as-of instant and the optional filters."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportParams:
    """What a report run is asked for.

    ``date_from``/``date_to`` bound the period, both inclusive; a bare date
    means midnight, so a bare ``date_to`` leaves out the rest of that day.
    ``as_of`` replaces the wall clock wherever a report looks back from "now".
    ``client_id``/``driver_id`` of ``None`` or ``0`` and an empty or
    ``todos`` status add no predicate; an empty search term adds none either.
    """

    date_from: str | None = "2024-01-01"
    date_to: str | None = "2024-12-31"
    as_of: str = "2025-03-31 12:00:00"
    client_id: int | None = None
    driver_id: int | None = None
    status: str | None = None
    search: str | None = None

    def but(self, **changes) -> "ReportParams":
        return replace(self, **changes)

    @property
    def as_of_date(self) -> str:
        return self.as_of[:10]


# The calendar-year 2024 window, looked at from 31 March 2025 at noon: the
# standard run of the scheduled reports.
DEFAULT_PARAMS = ReportParams()
