"""The forecast schedule and default calendar settings for jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import StrEnum

from shelfcast.periods import Months, Period, TrailingWindows, Weeks

# Sales history: 55 weeks starting on a Wednesday, and the corresponding calendar months.
HISTORY_WEEKS = Weeks(date(2017, 3, 1), 55)
HISTORY_MONTHS = Months(date(2017, 3, 1), 13)
HISTORY_YEAR = Months(date(2017, 3, 1), 12)

# Weekly tables without a fixed date range start each week on this date's weekday.
WEEK_ORIGIN = HISTORY_WEEKS.start

# Forecasts are generated as of this date, using only earlier sales.
FORECAST_DAY = date(2018, 3, 16)

# The day after the latest sales and traffic files.
RUN_DAY = date(2018, 6, 19)

# Prior-year weeks repeated by the seasonal baselines.
LAST_YEAR_WEEKS = Weeks(date(2017, 5, 1), 5)

# Target weeks of the planners' saved forecasts.
SAVED_FORECAST_WEEKS = Weeks(date(2018, 2, 8), 5)

# Every Monday with at least five weeks of prior history.
HISTORY_ANCHORS = Weeks(date(2017, 4, 10), 61)


class Phase(StrEnum):
    TRAIN = "train"
    VALIDATE = "validate"
    PREDICT = "predict"


@dataclass(frozen=True)
class Schedule:
    """A rolling-origin schedule with one model per horizon.

    Features are computed from the weeks before an *anchor* date. The label covers the week ending
    ``lead_days`` after the anchor. Each horizon advances the anchor by one week and keeps the same
    lead time.
    """

    train_from: date = date(2018, 1, 1)
    validate_from: date = date(2018, 2, 23)
    predict_from: date = date(2018, 2, 16)
    lead_days: int = 45
    horizons: int = 5
    window_weeks: tuple[int, ...] = (5, 6, 7, 8)

    def __post_init__(self) -> None:
        if self.lead_days < 0:
            raise ValueError(f"the lead cannot be negative, got {self.lead_days}")
        if self.horizons < 1:
            raise ValueError(f"at least one horizon is needed, got {self.horizons}")

    def anchors(self, phase: Phase) -> Weeks:
        """Return the weeks whose start dates are the phase's anchors, one per horizon."""
        first_anchors = {
            Phase.TRAIN: self.train_from,
            Phase.VALIDATE: self.validate_from,
            Phase.PREDICT: self.predict_from,
        }
        return Weeks(first_anchors[phase], self.horizons)

    def ending_on(self, run_day: date) -> Schedule:
        """Return the schedule shifted so that its last prediction anchor is ``run_day``."""
        shift = run_day - self.anchors(Phase.PREDICT).starts[-1]
        start_dates = {
            f"{phase}_from": self.anchors(phase).start + shift for phase in Phase
        }
        return replace(self, **start_dates)

    def label_week(self, anchor: date) -> Period:
        """Return the target week of a forecast made at ``anchor``."""
        return Period.before(anchor + timedelta(days=self.lead_days), 1)

    def label_weeks(self, phase: Phase) -> Weeks:
        return Weeks(self.label_week(self.anchors(phase).start).start, self.horizons)

    def windows(self, *phases: Phase) -> TrailingWindows:
        """Return the feature windows for ``phases``, deduplicating shared anchors."""
        anchors = (anchor for phase in phases for anchor in self.anchors(phase).starts)
        return TrailingWindows.at(anchors, self.window_weeks)


DEFAULT_SCHEDULE = Schedule()
