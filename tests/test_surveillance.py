from datetime import date, timedelta

import pytest

from notifact.model import UNKNOWN
from notifact.surveillance import curves, delays
from notifact.surveillance.allocation import allocate_unknown_deaths
from tests.builders import record, records, collect_rows, make_star

MONDAY = date(2020, 12, 14)


def week(offset: int) -> date:
    return MONDAY + timedelta(weeks=offset)


def test_outbreak_episodes_span_year_boundary_and_end_below_threshold(spark):
    weekly_counts = {0: 4, 1: 9, 2: 9, 3: 9, 4: 11, 9: 5}
    star = make_star(
        spark,
        *(
            dict(cal_date=week(n) + timedelta(days=6), notifications=count)
            for n, count in weekly_counts.items()
        ),
    )
    episodes_df = curves.outbreak_episodes(star)
    assert collect_rows(episodes_df.drop("municipality")) == [
        (week(1), 3, 27, week(1)),
        (week(9), 1, 5, week(9)),
    ]
    custom_threshold_df = curves.outbreak_episodes(
        star, min_notifications=6, factor=1.0
    )
    assert collect_rows(custom_threshold_df.drop("municipality")) == [
        (week(1), 4, 38, week(4))
    ]


def test_moving_average_treats_missing_days_as_zero(spark):
    daily_counts = {0: 7, 6: 14, 7: None}
    star = make_star(
        spark,
        *(
            dict(cal_date=MONDAY + timedelta(days=n), notifications=count)
            for n, count in daily_counts.items()
        ),
    )
    curve = collect_rows(
        curves.daily_curves(star), "cal_date", "mean_7d", "running_notifications"
    )
    assert [row[1:] for row in curve] == [(1.0, 7), (3.0, 21), (2.0, 21)]


def test_unknown_death_allocation_converges_to_observed_distribution(spark):
    profiles = [("80+", "M")] * 3 + [("80+", "F"), ("80+", "I"), (UNKNOWN, UNKNOWN)]
    star = make_star(
        spark, *(dict(age_band=band, sex=sex, is_death=1) for band, sex in profiles)
    )

    def get_oldest_band_allocations(iterations):
        rows = collect_rows(
            allocate_unknown_deaths(star, iterations),
            "age_band",
            "sex",
            "allocated_deaths",
        )
        assert len(rows) == 18
        assert sum(row[2] for row in rows) == pytest.approx(len(profiles))
        return [row[2] for row in rows[-2:]]

    assert get_oldest_band_allocations(1) == pytest.approx(
        [1 + 1 / 2 + 1 / 18, 3 + 1 / 2 + 1 / 18]
    )
    assert get_oldest_band_allocations(20) == pytest.approx([1.5, 4.5])


def test_nowcast_scales_by_historical_completeness_and_excludes_future_records(spark):
    notified_and_received_days = [(1, 2), (1, 4), (1, 9), (9, 10), (9, 11), (10, 10)]
    rows = [
        record(
            record_id,
            f"2021-03-{received_day:02d} 23:59",
            datanotificacao=f"{notified_day}/3/2021",
        )
        for record_id, (notified_day, received_day) in enumerate(
            notified_and_received_days
        )
    ]
    assert collect_rows(
        delays.nowcast(records(spark, *rows), date(2021, 3, 10), horizon_days=3).drop(
            "cal_date"
        )
    ) == [
        (0, 1, 0.0, None),
        (1, 1, 0.5, 2.0),
        (2, 0, 0.5, 0.0),
    ]
