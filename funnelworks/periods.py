"""Calendar date ranges. Reports take dates as arguments and never read the system clock."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def complete_days(cls, start: date, today: date) -> Period:
        """Return the period from ``start`` through yesterday, since today's partial data would look like a drop."""
        return cls(start, today - DAY)

    @classmethod
    def trailing(cls, days: int, today: date) -> Period:
        """Return the period covering the last ``days`` complete days."""
        return cls.complete_days(today - days * DAY, today)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering a full calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as ``2026-01-01..2026-03-31``; either bound may be omitted."""
        start, end = (
            date.fromisoformat(bound) if bound else None for bound in text.split("..")
        )
        return cls(start, end)

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    def bounds(self) -> tuple[date, date]:
        """Return ``(start, end)``, raising ``ValueError`` if the period is unbounded."""
        if self.start is None or self.end is None:
            raise ValueError(f"the period {self} needs both a first and a last day")
        return self.start, self.end

    def days(self) -> list[date]:
        """Return every date in the period, or an empty list if ``end`` precedes ``start``."""
        start, end = self.bounds()
        return [start + offset * DAY for offset in range((end - start).days + 1)]

    def overlap(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        starts = [day for day in (self.start, other.start) if day]
        ends = [day for day in (self.end, other.end) if day]
        return Period(max(starts, default=None), min(ends, default=None))

    def contains(self, column: str) -> Column:
        """Build a predicate for whether a date or timestamp column is in the period. Nulls never match.

        Spark unwraps the cast in the comparison, so predicate pushdown still applies.
        """
        conditions = [f"{column} IS NOT NULL"]
        if self.start:
            conditions.append(f"CAST({column} AS DATE) >= DATE '{self.start}'")
        if self.end:
            conditions.append(f"CAST({column} AS DATE) <= DATE '{self.end}'")
        return F.expr(" AND ".join(conditions))
