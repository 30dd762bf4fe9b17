"""Working-day arithmetic as plain Spark column expressions.

A duration from day ``a`` to day ``b`` counts the days ``d`` with
``a < d <= b`` that are working days; it is negated when ``b`` is before
``a``, 0 on the same day and NULL when either day is NULL. A working day is
one whose weekday is not in the calendar's weekend and, for the holiday
variant, that is not a listed holiday. Days are column names or literal
dates; timestamp columns are cast to their date.

Both variants reduce to a difference of working-day numbers::

    n(d)  = unix_date(d) + 3                  days since the Monday 1969-12-29
    N(d)  = floor(n / 7) * working_weekdays + prefix[n mod 7] - H(d)
    f(a, b) = N(b) - N(a)

``prefix[j]`` counts the working weekdays among Monday..weekday ``j`` and
``H(d)`` counts the holidays on or before ``d`` that fall on a working
weekday (so a holiday on a weekend is not removed twice). ``H`` is read from
a dense cumulative array over the holiday span, indexed by the clamped day
offset. The array is a folded literal, so every duration stays a branch-free
expression inside whole-stage code generation: no UDF, no join against a
calendar table and no Python on the executors.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The report's default weekend: Friday and Saturday.
DEFAULT_WEEKEND = ("Friday", "Saturday")

# Largest holiday list read into a calendar. It bounds the literals that every
# duration expression carries.
MAX_HOLIDAYS = 100_000
# Holidays further apart than this are counted in arrays of their own, so that
# a single far-off date costs one entry and not one for each day up to it.
CLUSTER_GAP_DAYS = 3_650

_EPOCH = dt.date(1970, 1, 1)


def weekday_number(day: str | int) -> int:
    """Monday = 0 ... Sunday = 6, from a weekday name or number."""
    if isinstance(day, int):
        if not 0 <= day <= 6:
            raise ValueError(f"weekday number out of range: {day}")
        return day
    try:
        return WEEKDAY_NAMES.index(day.strip().capitalize())
    except ValueError:
        raise ValueError(f"unknown weekday: {day!r}") from None


@dataclass(frozen=True)
class WorkCalendar:
    """A weekend (weekday numbers, Monday = 0) and a set of holiday dates."""

    weekend: tuple[int, ...] = (4, 5)
    holidays: tuple[dt.date, ...] = ()

    @classmethod
    def of(
        cls,
        weekend: Iterable[str | int] = DEFAULT_WEEKEND,
        holidays: Iterable[dt.date] = (),
    ) -> WorkCalendar:
        """Build a calendar; holidays are de-duplicated and sorted, NULLs dropped."""
        days = tuple(sorted({weekday_number(d) for d in weekend}))
        if len(days) == 7:
            raise ValueError("a weekend cannot cover the whole week")
        hols = tuple(sorted({h for h in holidays if h is not None}))
        if len(hols) > MAX_HOLIDAYS:
            raise ValueError(f"more than {MAX_HOLIDAYS} holidays")
        return cls(days, hols)

    @classmethod
    def from_table(
        cls,
        holidays: DataFrame,
        weekend: Iterable[str | int] = DEFAULT_WEEKEND,
        date_column: str = "holiday_date",
        years: Iterable[int] | None = None,
    ) -> WorkCalendar:
        """Read the distinct non-NULL holiday dates of a calendar table.

        The holiday table is a small dimension; its distinct dates are
        collected only after checking that there are at most
        ``MAX_HOLIDAYS`` of them. ``years`` optionally keeps the holidays of
        those calendar years only.
        """
        dates = holidays.select(F.col(date_column).cast("date").alias("d")).where(
            F.col("d").isNotNull()
        )
        if years is not None:
            dates = dates.where(F.year("d").isin(list(years)))
        rows = dates.distinct().limit(MAX_HOLIDAYS + 1).collect()
        if len(rows) > MAX_HOLIDAYS:
            raise ValueError(f"holiday table has more than {MAX_HOLIDAYS} distinct dates")
        return cls.of(weekend, (r.d for r in rows))

    def without_holidays(self) -> WorkCalendar:
        return WorkCalendar(self.weekend, ())

    @property
    def working_weekdays(self) -> tuple[int, ...]:
        return tuple(d for d in range(7) if d not in self.weekend)

    def working_holidays(self) -> tuple[dt.date, ...]:
        """Holidays that fall on a working weekday; only these are subtracted."""
        return tuple(h for h in self.holidays if h.weekday() not in self.weekend)

    def is_working_day(self, day: dt.date) -> bool:
        return day.weekday() not in self.weekend and day not in set(self.holidays)

    def day_number(self, day: dt.date) -> int:
        """``N(day)`` computed in Python, equal to :func:`working_day_number` for a literal."""
        n = (day - _EPOCH).days + 3
        working = self.working_weekdays
        number = (n // 7) * len(working) + sum(1 for w in working if w <= n % 7)
        return number - bisect.bisect_right(self.working_holidays(), day)


def _date_sql(value: str) -> str:
    return "CAST(`" + value.replace("`", "``") + "` AS DATE)"


def working_day_number(day: str | dt.date, calendar: WorkCalendar) -> Column:
    """``N(d)``: an int that grows by one on every working day of ``calendar``.

    ``day`` is a column name or a literal date; a literal gives a literal
    number. Only differences of two numbers are meaningful; see
    :func:`working_days_between`. The expression is handed to Spark as one
    SQL expression, so building it costs one call whatever the calendar.
    """
    if isinstance(day, dt.date):
        return F.lit(calendar.day_number(day if not isinstance(day, dt.datetime) else day.date()))
    days = f"unix_date({_date_sql(day)})"
    n = f"({days} + 3)"
    working = calendar.working_weekdays
    prefix = ", ".join(str(sum(1 for w in working if w <= j)) for j in range(7))
    number = f"CAST(floor({n} / 7) AS INT) * {len(working)} + get(array({prefix}), pmod({n}, 7))"

    hols = calendar.working_holidays()
    if not hols:
        return F.expr(f"CAST({number} AS INT)")
    clusters = [[hols[0]]]
    for h in hols[1:]:
        if (h - clusters[-1][-1]).days > CLUSTER_GAP_DAYS:
            clusters.append([])
        clusters[-1].append(h)
    passed = " - ".join(_holidays_passed_sql(days, cluster) for cluster in clusters)
    return F.expr(f"CAST({number} - {passed} AS INT)")


def _holidays_passed_sql(days: str, holidays: list[dt.date]) -> str:
    """SQL for how many of the sorted ``holidays`` are on or before the day numbered ``days``."""
    first = (holidays[0] - _EPOCH).days
    span = (holidays[-1] - holidays[0]).days + 1
    # cumulative[k] = holidays on or before first + k - 1, cumulative[0] = 0.
    cumulative = [0] * (span + 1)
    for h in holidays:
        cumulative[(h - _EPOCH).days - first + 1] += 1
    for k in range(1, span + 1):
        cumulative[k] += cumulative[k - 1]
    # One JSON string literal parsed by from_json: Catalyst folds it into a
    # constant array, far cheaper to plan than one literal per entry.
    array = f"from_json('{json.dumps(cumulative, separators=(',', ':'))}', 'array<int>')"
    return f"get({array}, least(greatest({days} - {first - 1}, 0), {span}))"


def working_days_between(start: str | dt.date, end: str | dt.date, calendar: WorkCalendar) -> Column:
    """Working days ``d`` with ``start < d <= end``; negative when ``end`` is earlier."""
    return (working_day_number(end, calendar) - working_day_number(start, calendar)).cast("int")


def days_excl_weekend(
    start: str | dt.date, end: str | dt.date, weekend: Iterable[str | int] = DEFAULT_WEEKEND
) -> Column:
    """Days from ``start`` to ``end`` leaving out the weekend days."""
    return working_days_between(start, end, WorkCalendar.of(weekend))


def days_excl_holiday(start: str | dt.date, end: str | dt.date, calendar: WorkCalendar) -> Column:
    """Days from ``start`` to ``end`` leaving out weekend days and holidays.

    Pass ``WorkCalendar.of(weekend=(), holidays=...)`` to leave out holidays only.
    """
    return working_days_between(start, end, calendar)
