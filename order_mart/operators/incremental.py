"""Incremental extract: the fact rows updated since the start of the run window.

The window's start is the only bound. Its end never filters rows; it is the
as-of date of the ageing columns. A NULL update date never passes. Written as
one comparison on the raw column, the predicate reaches the Parquet scan
(row-group skipping) and, for JDBC inputs, the source database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE_DATE = "item_updated_at_dt"

# Default run window of the report: items updated since 1 January 2023, aged
# as of 1 June 2023.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_AS_OF = dt.date(2023, 6, 1)


def parse_run_date(text: str) -> dt.date:
    """A run-window date given as day, month and year digits, e.g. ``01062023``."""
    text = text.strip()
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"expected ddMMyyyy digits, got {text!r}")
    return dt.date(int(text[4:]), int(text[2:4]), int(text[:2]))


def updated_since(
    facts: DataFrame, start: dt.date = DEFAULT_START, column: str = UPDATE_DATE
) -> DataFrame:
    """Rows whose update date is on or after ``start``; no upper bound."""
    if isinstance(start, dt.datetime):
        start = start.date()
    return facts.where(F.col(column) >= F.lit(start))


def updated_since_yesterday(
    facts: DataFrame, today: dt.date | Column | None = None, column: str = UPDATE_DATE
) -> DataFrame:
    """Rolling daily mode: rows updated yesterday or later.

    ``today`` defaults to the session's current date, resolved once per query.
    """
    if today is None:
        today_col = F.current_date()
    elif isinstance(today, Column):
        today_col = today
    else:
        today_col = F.lit(today)
    return facts.where(F.col(column) >= F.date_sub(today_col, 1))
