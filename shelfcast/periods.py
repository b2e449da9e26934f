"""Date ranges used as job parameters."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A half-open date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got [{self.start}, {self.end})"
            )

    @classmethod
    def before(cls, anchor: date, weeks: int) -> Period:
        """Return the period of ``weeks`` weeks whose last day is the day before ``anchor``."""
        return cls(anchor - timedelta(weeks=weeks), anchor)

    @classmethod
    def through(cls, first: date, last: date) -> Period:
        """Return the period from ``first`` to ``last``, both inclusive."""
        return cls(first, last + timedelta(days=1))

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        """Return the shortest period that contains all of ``periods``."""
        boundaries = period_boundaries(periods)
        return cls(boundaries[0], boundaries[-1])

    @property
    def last(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def shifted(self, days: int) -> Period:
        return Period(
            self.start + timedelta(days=days), self.end + timedelta(days=days)
        )


def period_boundaries(periods: Iterable[Period]) -> list[date]:
    """Return the sorted, distinct start and end dates of ``periods``."""
    return sorted({day for period in periods for day in (period.start, period.end)})


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping and adjacent periods."""
    merged: list[Period] = []
    for period in sorted(periods, key=lambda period: period.start):
        if merged and period.start <= merged[-1].end:
            merged[-1] = Period.covering([merged[-1], period])
        else:
            merged.append(period)
    return merged


@dataclass(frozen=True)
class Weeks:
    """``count`` consecutive seven-day weeks, the first beginning on ``start``."""

    start: date
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"at least one week is needed, got {self.count}")

    @property
    def starts(self) -> list[date]:
        return [self.start + timedelta(weeks=week) for week in range(self.count)]

    @property
    def numbers(self) -> range:
        """Week numbers, starting at 1."""
        return range(1, self.count + 1)

    @property
    def periods(self) -> list[Period]:
        return [Period(start, start + timedelta(weeks=1)) for start in self.starts]

    @property
    def period(self) -> Period:
        return Period(self.start, self.start + timedelta(weeks=self.count))

    def shifted(self, days: int) -> Weeks:
        return Weeks(self.start + timedelta(days=days), self.count)


@dataclass(frozen=True)
class Months:
    """``count`` consecutive calendar months, the first beginning on ``start``."""

    start: date
    count: int

    def __post_init__(self) -> None:
        if self.start.day != 1:
            raise ValueError(f"months begin on their first day, got {self.start}")
        if self.count < 1:
            raise ValueError(f"at least one month is needed, got {self.count}")

    @property
    def starts(self) -> list[date]:
        return [self._start_after(months) for months in range(self.count)]

    @property
    def periods(self) -> list[Period]:
        return [
            Period(self._start_after(n), self._start_after(n + 1))
            for n in range(self.count)
        ]

    @property
    def period(self) -> Period:
        return Period(self.start, self._start_after(self.count))

    def _start_after(self, months: int) -> date:
        years, month_index = divmod(self.start.month - 1 + months, 12)
        return date(self.start.year + years, month_index + 1, 1)


@dataclass(frozen=True)
class TrailingWindows:
    """One trailing window per anchor date and length in weeks, ending just before the anchor."""

    anchors: tuple[date, ...]
    lengths: tuple[int, ...]

    def __post_init__(self) -> None:
        if not self.anchors or not self.lengths or min(self.lengths) < 1:
            raise ValueError(
                "trailing windows need an anchor and lengths of at least one week"
            )

    @classmethod
    def at(cls, anchors: Iterable[date], lengths: Iterable[int]) -> TrailingWindows:
        """Create windows from ``anchors`` and ``lengths``, deduplicating and sorting both."""
        return cls(tuple(sorted(set(anchors))), tuple(sorted(set(lengths))))

    @property
    def periods(self) -> list[Period]:
        return [
            Period.before(anchor, weeks)
            for anchor in self.anchors
            for weeks in self.lengths
        ]

    @property
    def period(self) -> Period:
        return Period.covering(self.periods)
