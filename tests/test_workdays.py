"""Working-day durations against day-by-day counting."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from order_mart.functions.workdays import (
    WorkCalendar,
    days_excl_holiday,
    days_excl_weekend,
    working_days_between,
)


def brute_force(a: dt.date | None, b: dt.date | None, calendar: WorkCalendar) -> int | None:
    if a is None or b is None:
        return None
    lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
    count, day = 0, lo + dt.timedelta(days=1)
    while day <= hi:
        if calendar.is_working_day(day):
            count += 1
        day += dt.timedelta(days=1)
    return sign * count


def random_pairs(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base = dt.date(1969, 6, 1)
    pairs = []
    for _ in range(n):
        a = base + dt.timedelta(days=rng.randrange(0, 20_000))
        b = a + dt.timedelta(days=rng.randrange(-60, 61))
        pairs.append((a, b))
    pairs += [(None, base), (base, None), (base, base)]
    return pairs


# A holiday list made up for the test, with a weekend holiday and one before 1970.
HOLIDAYS = [
    dt.date(2023, 1, 9),
    dt.date(2023, 4, 28),  # a Friday: inside the default weekend
    dt.date(2023, 5, 1),
    dt.date(2023, 10, 2),
    dt.date(2023, 10, 3),
    dt.date(1969, 12, 31),
]


@pytest.mark.parametrize(
    "weekend",
    [("Friday", "Saturday"), ("Saturday", "Sunday"), (), ("Sunday",), ("Monday", "Wednesday", "Friday")],
)
@pytest.mark.parametrize("with_holidays", [False, True])
def test_matches_day_by_day_counting(spark, weekend, with_holidays):
    calendar = WorkCalendar.of(weekend, HOLIDAYS if with_holidays else ())
    pairs = random_pairs(300, seed=len(weekend) * 2 + with_holidays)
    # Holiday-adjacent pairs, so clamping at both ends of the holiday span is exercised.
    pairs += [(h - dt.timedelta(days=3), h + dt.timedelta(days=3)) for h in HOLIDAYS]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", working_days_between("a", "b", calendar).alias("n")).collect()
    for row in got:
        assert row.n == brute_force(row.a, row.b, calendar), (row.a, row.b)


def test_python_day_number_agrees_with_spark(spark):
    calendar = WorkCalendar.of(("Friday", "Saturday"), HOLIDAYS)
    start = dt.date(2022, 12, 25)
    got = (
        spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(400)], "d date")
        .select("d", working_days_between(dt.date(2000, 1, 1), "d", calendar).alias("n"))
        .collect()
    )
    for row in got:
        assert row.n == calendar.day_number(row.d) - calendar.day_number(dt.date(2000, 1, 1))


def test_empty_calendar_is_plain_date_difference(spark):
    df = spark.createDataFrame(random_pairs(200, seed=7), "a date, b date")
    bad = df.where(working_days_between("a", "b", WorkCalendar.of(())) != F.datediff("b", "a"))
    assert bad.count() == 0


def test_antisymmetric_and_additive(spark):
    calendar = WorkCalendar.of(("Friday", "Saturday"), HOLIDAYS)
    rows = [(a, b, b + dt.timedelta(days=17)) for a, b in random_pairs(200, seed=11) if a and b]
    df = spark.createDataFrame(rows, "a date, b date, c date")
    ab, ba = days_excl_holiday("a", "b", calendar), days_excl_holiday("b", "a", calendar)
    bc, ac = days_excl_holiday("b", "c", calendar), days_excl_holiday("a", "c", calendar)
    assert df.where((ab != -ba) | (ab + bc != ac)).count() == 0


def test_holiday_on_weekend_is_not_removed_twice(spark):
    friday = dt.date(2023, 4, 28)
    with_it = WorkCalendar.of(("Friday", "Saturday"), [friday])
    df = spark.createDataFrame([(friday - dt.timedelta(days=1), friday + dt.timedelta(days=2))], "a date, b date")
    row = df.select(
        days_excl_holiday("a", "b", with_it).alias("hol"), days_excl_weekend("a", "b").alias("wk")
    ).first()
    assert row.hol == row.wk == 1


def test_timestamps_count_by_their_date(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 8, 0, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(days_excl_weekend("a", "b").alias("n")).first().n == 5


def test_calendar_rejects_bad_input():
    with pytest.raises(ValueError):
        WorkCalendar.of(("Funday",))
    with pytest.raises(ValueError):
        WorkCalendar.of(range(7))


def test_far_off_holidays_leave_other_durations_alone(spark):
    near = [dt.date(2023, 1, 25), dt.date(2023, 4, 23)]
    far = [dt.date(1, 1, 1), *near, dt.date(9999, 12, 31)]
    rows = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2023, 5, 1))], "a date, b date")
    found = [rows.select(working_days_between("a", "b", WorkCalendar.of(holidays=h))).first()[0] for h in (near, far)]
    assert found[0] == found[1]
