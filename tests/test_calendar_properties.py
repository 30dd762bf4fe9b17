"""Pure-Python properties of the calendar and of input type compatibility."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from order_mart.functions.workdays import WorkCalendar
from order_mart.sources.schema_check import can_read_as

days = st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2080, 12, 31))
weekends = st.sets(st.integers(min_value=0, max_value=6), max_size=6)


def count_between(a: dt.date, b: dt.date, calendar: WorkCalendar) -> int:
    lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
    n = sum(1 for i in range(1, (hi - lo).days + 1) if calendar.is_working_day(lo + dt.timedelta(days=i)))
    return sign * n


@settings(max_examples=300, deadline=None)
@given(a=days, span=st.integers(min_value=-400, max_value=400), weekend=weekends,
       holidays=st.lists(days, max_size=12))
def test_day_numbers_count_working_days(a, span, weekend, holidays):
    b = a + dt.timedelta(days=span)
    calendar = WorkCalendar.of(weekend, holidays)
    assert calendar.day_number(b) - calendar.day_number(a) == count_between(a, b, calendar)


def test_type_compatibility():
    dec = T.DecimalType(12, 2)
    assert can_read_as(T.IntegerType(), T.LongType())
    assert not can_read_as(T.LongType(), T.IntegerType())
    assert can_read_as(T.DecimalType(10, 2), dec) and can_read_as(T.IntegerType(), dec)
    assert not can_read_as(T.DecimalType(14, 2), dec) and not can_read_as(T.DecimalType(12, 3), dec)
    assert not can_read_as(T.LongType(), dec)
    assert can_read_as(T.DateType(), T.TimestampNTZType())
    assert not can_read_as(T.TimestampNTZType(), T.DateType())
    assert not can_read_as(T.StringType(), T.LongType()) and not can_read_as(T.LongType(), T.StringType())
    assert can_read_as(T.IntegerType(), T.DoubleType()) and not can_read_as(T.StringType(), T.DoubleType())
