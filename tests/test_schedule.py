"""Tests for periods and the forecast schedule."""

from datetime import date

import pytest

from shelfcast.periods import Months, Period, TrailingWindows, Weeks, merge_periods
from shelfcast.schedule import (
    DEFAULT_SCHEDULE,
    HISTORY_MONTHS,
    HISTORY_WEEKS,
    Phase,
    Schedule,
)


def test_history_date_ranges():
    assert HISTORY_WEEKS.periods[-1] == Period(date(2018, 3, 14), date(2018, 3, 21))
    assert HISTORY_MONTHS.period == Period.through(date(2017, 3, 1), date(2018, 3, 31))


@pytest.mark.parametrize(
    ("phase", "last_anchor", "label_days"),
    [
        (Phase.TRAIN, date(2018, 1, 29), Period(date(2018, 2, 8), date(2018, 3, 15))),
        (Phase.VALIDATE, date(2018, 3, 23), Period(date(2018, 4, 2), date(2018, 5, 7))),
        (
            Phase.PREDICT,
            date(2018, 3, 16),
            Period(date(2018, 3, 26), date(2018, 4, 30)),
        ),
    ],
)
def test_default_schedule(phase, last_anchor, label_days):
    assert DEFAULT_SCHEDULE.anchors(phase).starts[-1] == last_anchor
    assert DEFAULT_SCHEDULE.label_weeks(phase).period == label_days


def test_anchors_are_deduplicated_across_phases():
    assert len(DEFAULT_SCHEDULE.windows(*Phase).anchors) == 11


def test_merges_adjacent_and_nested_periods():
    def make_period(start_day, end_day):
        return Period(date(2018, 1, start_day), date(2018, 1, end_day))

    periods = [
        make_period(20, 22),
        make_period(1, 10),
        make_period(2, 3),
        make_period(10, 12),
    ]
    assert merge_periods(periods) == [make_period(1, 12), make_period(20, 22)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Period(date(2018, 1, 1), date(2018, 1, 1)),
        lambda: Weeks(date(2018, 1, 1), 0),
        lambda: Months(date(2018, 1, 2), 1),
        lambda: TrailingWindows.at([date(2018, 1, 1)], [0]),
        lambda: Schedule(lead_days=-1),
        lambda: Schedule(horizons=0),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
