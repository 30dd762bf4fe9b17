"""Lifecycle durations of order items in working days.

Each duration is ``(name, start, end)``: the working days from the start
milestone to the end one, by :mod:`order_mart.functions.workdays`. Lead times
run between two milestone dates of the item; ageing runs from a milestone to
the run's as-of date and has no status condition, so it keeps growing after
delivery and is negative for milestones after the as-of date.

The lists are data, so a caller can pass their own. The defaults below are
the report's columns, names (misspellings included) and milestones exactly as
the reporting table defines them; ``beingreturn_to_returned_wk`` ends at the
rejection date while its holiday twin ends at the return date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from order_mart.functions.workdays import WorkCalendar, working_day_number

AS_OF = "as_of"

# Lead times in working days without weekends and holidays: (column, start, end).
LEAD_TIMES_HOLIDAY: list[tuple[str, str, str]] = [
    ("places_to_confirmed", "last_placed_dt", "last_confirm_status_dt"),
    ("confirmed_to_inprogress", "last_confirm_status_dt", "last_inprogress_dt"),
    ("inprogress_to_rts", "last_inprogress_dt", "last_ready_to_ship_dt"),
    ("rts_to_delivered", "last_ready_to_ship_dt", "last_del_status_dt"),
    ("rts_to_atdc", "last_ready_to_ship_dt", "first_at_dc_dt"),
    ("placed_to_delivered", "last_placed_dt", "last_del_status_dt"),
    ("confirmed_to_delivered", "last_confirm_status_dt", "last_del_status_dt"),
    ("atdc_to_delivered", "first_at_dc_dt", "last_del_status_dt"),
    ("inprogress_to_delivered", "last_inprogress_dt", "last_del_status_dt"),
    ("creation_to_confirmed", "item_created_at_dt", "last_confirm_status_dt"),
    ("rts_to_shipped", "last_ready_to_ship_dt", "last_shipped_dt"),
    ("shipped_to_deliver", "last_shipped_dt", "last_del_status_dt"),
    ("creation_to_deliver", "item_created_at_dt", "last_del_status_dt"),
    ("creation_to_reject", "item_created_at_dt", "last_rej_status_dt"),
    ("beingreturned_to_returned", "last_being_returned_dt", "last_return_status_dt"),
    ("creation_to_cancel", "item_created_at_dt", "last_can_status_dt"),
    ("confirmed_to_cancel", "last_confirm_status_dt", "last_can_status_dt"),
]

# Ageing up to the as-of date in working days without weekends and holidays.
AGEING_HOLIDAY: list[tuple[str, str, str]] = [
    ("confirmation_to_date", "last_confirm_status_dt", AS_OF),
    ("inprogress_to_date", "last_inprogress_dt", AS_OF),
    ("rts_to_date", "last_ready_to_ship_dt", AS_OF),
    ("first_at_dc_to_date", "first_at_dc_dt", AS_OF),
    ("last_at_dc_to_date", "last_at_dc_dt", AS_OF),
    ("creation_to_date", "item_created_at_dt", AS_OF),
]

# Lead times in days without weekends, including distribution-centre and
# return-to-seller paths.
LEAD_TIMES_WEEKEND: list[tuple[str, str, str]] = [
    ("atdc_to_dccanceled_wk", "first_at_dc_dt", "last_dc_canceled_dt"),
    ("atdc_to_dcreturned_wk", "first_at_dc_dt", "last_dc_returned_dt"),
    ("atdc_to_dcscheduled_wk", "first_at_dc_dt", "last_dc_scheduled_dt"),
    ("atdc_to_delivered_wk", "first_at_dc_dt", "last_del_status_dt"),
    ("atdc_to_rejection_wk", "first_at_dc_dt", "last_rej_status_dt"),
    ("atdc_to_returned_wk", "first_at_dc_dt", "last_return_status_dt"),
    ("beingreturn_to_dcreturned_wk", "last_being_returned_dt", "last_dc_returned_dt"),
    ("beingreturn_to_returned_wk", "last_being_returned_dt", "last_rej_status_dt"),
    ("creation_to_atdc_wk", "item_created_at_dt", "first_at_dc_dt"),
    ("creation_to_canceled_wk", "item_created_at_dt", "last_can_status_dt"),
    ("creation_to_confirmed_wk", "item_created_at_dt", "last_confirm_status_dt"),
    ("creation_to_dcreturned_wk", "item_created_at_dt", "last_dc_returned_dt"),
    ("creation_to_delivered_wk", "item_created_at_dt", "last_del_status_dt"),
    ("creation_to_rejection_wk", "item_created_at_dt", "last_rej_status_dt"),
    ("creation_to_returned_wk", "item_created_at_dt", "last_return_status_dt"),
    ("dccancled_to_dcreturntoseller_wk", "last_dc_canceled_dt", "last_dc_returned_to_seller_dt"),
    ("dcrejected_to_dcreturntoseller_wk", "last_dc_rejected_dt", "last_dc_returned_to_seller_dt"),
    ("dcreturned_to_dcreturntoseller_wk", "last_dc_returned_dt", "last_dc_returned_to_seller_dt"),
    ("inprogress_to_readytoship_wk", "last_inprogress_dt", "last_ready_to_ship_dt"),
    ("inprogress_to_delivered_wk", "last_inprogress_dt", "last_del_status_dt"),
    ("readytoship_to_atdc_wk", "last_ready_to_ship_dt", "first_at_dc_dt"),
    ("readytoship_to_delivered_wk", "last_ready_to_ship_dt", "last_del_status_dt"),
    ("rejected_to_dcrejected_wk", "last_rej_status_dt", "last_dc_rejected_dt"),
    ("returned_to_dcreturned_wk", "last_return_status_dt", "last_dc_returned_dt"),
    ("beingreturned_to_returntoseller_wk", "last_being_returned_dt", "last_dc_returned_to_seller_dt"),
    ("confirmed_to_inprogess_wk", "last_confirm_status_dt", "last_inprogress_dt"),
]

# Ageing up to the as-of date in days without weekends; rts_to_today_wk is a double.
AGEING_WEEKEND: list[tuple[str, str, str]] = [
    ("atdc_to_today_wk", "first_at_dc_dt", AS_OF),
    ("confirmed_to_today_wk", "last_confirm_status_dt", AS_OF),
    ("creation_to_today_wk", "item_created_at_dt", AS_OF),
    ("rts_to_today_wk", "last_ready_to_ship_dt", AS_OF),
]

# Durations whose report column is a double rather than an int.
DOUBLE_DURATIONS = frozenset({"rts_to_today_wk"})


def milestones(specs: Sequence[tuple[str, str, str]]) -> list[str]:
    """The distinct milestone columns of ``specs``, in first-use order (as-of excluded)."""
    seen: list[str] = []
    for _, start, end in specs:
        for m in (start, end):
            if m != AS_OF and m not in seen:
                seen.append(m)
    return seen


def add_day_numbers(
    df: DataFrame, specs: Sequence[tuple[str, str, str]], calendar: WorkCalendar, tag: str
) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with the working-day number of every milestone of ``specs``.

    The numbers get their own projection, so each is computed once per row
    however many durations use it (Catalyst does not inline a non-trivial
    expression into several uses), and the durations become subtractions.
    Returns the frame and the number column of each milestone.
    """
    names = {m: f"__{tag}_{m}" for m in milestones(specs)}
    numbers = [working_day_number(m, calendar).alias(col) for m, col in names.items()]
    return df.select("*", *numbers), names


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def duration_sql(
    specs: Sequence[tuple[str, str, str]],
    calendar: WorkCalendar,
    as_of: dt.date | None,
    numbers: dict[str, str],
) -> dict[str, str]:
    """Each duration as a SQL expression over number columns from :func:`add_day_numbers`.

    Handing a whole list of these to ``selectExpr`` costs one call, however
    many durations there are. The as-of date's number is a literal.
    """
    out = {}
    for name, start, end in specs:
        terms = []
        for milestone in (end, start):
            if milestone == AS_OF:
                if as_of is None:
                    raise ValueError("ageing durations need an as-of date")
                terms.append(str(calendar.day_number(as_of)))
            else:
                terms.append(_quoted(numbers[milestone]))
        value = f"CAST({terms[0]} - {terms[1]} AS INT)"
        out[name] = f"CAST({value} AS DOUBLE)" if name in DOUBLE_DURATIONS else value
    return out


def with_durations(
    df: DataFrame,
    specs: Sequence[tuple[str, str, str]],
    calendar: WorkCalendar,
    as_of: dt.date | None = None,
    keep: Sequence[str] = ("sales_item_key",),
) -> DataFrame:
    """``keep`` columns followed by the durations of ``specs``, one row per input row."""
    numbered, numbers = add_day_numbers(df.select(*keep, *milestones(specs)), specs, calendar, "n")
    exprs = [_quoted(k) for k in keep]
    exprs += [f"{sql} AS {_quoted(n)}" for n, sql in duration_sql(specs, calendar, as_of, numbers).items()]
    return numbered.selectExpr(*exprs)


def lead_times_holiday(df: DataFrame, calendar: WorkCalendar, **kw) -> DataFrame:
    return with_durations(df, LEAD_TIMES_HOLIDAY, calendar, **kw)


def ageing_holiday(df: DataFrame, as_of: dt.date, calendar: WorkCalendar, **kw) -> DataFrame:
    return with_durations(df, AGEING_HOLIDAY, calendar, as_of=as_of, **kw)


def lead_times_weekend(df: DataFrame, calendar: WorkCalendar, **kw) -> DataFrame:
    return with_durations(df, LEAD_TIMES_WEEKEND, calendar.without_holidays(), **kw)


def ageing_weekend(df: DataFrame, as_of: dt.date, calendar: WorkCalendar, **kw) -> DataFrame:
    return with_durations(df, AGEING_WEEKEND, calendar.without_holidays(), as_of=as_of, **kw)
