"""Business rules of the reporting table as Spark column expressions.

Each rule is a pure ``Column`` function, so the report applies all of them in
one projection that Catalyst can prune and code-generate. The rules keep the
source system's quirks on purpose: statuses compare case-insensitively but
untrimmed, ``shipping_by`` compares exactly, and several rules have no
``otherwise`` branch and yield NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Final statuses that give an item an operating date on its last delivery date.
OPERATING_ON_DELIVERY = ("DELIVERED", "COMPLETE", "RETURNED", "CLOSED")
# Final status that gives an item an operating date on its last rejection date.
OPERATING_ON_REJECTION = "REJECTED"
# Final statuses counted as delivered.
DELIVERED_STATUSES = ("DELIVERED", "COMPLETE")
# Both spellings of a cancelled item's final status.
CANCELLED_STATUSES = ("CANCELED", "CANCELLED")
# Final statuses after which nothing is left to do for an item.
FINAL_STATUSES = (*OPERATING_ON_DELIVERY, OPERATING_ON_REJECTION, *CANCELLED_STATUSES)

# Sellers whose items are the marketplace's own house label.
HOUSE_LABEL_SELLERS = (2622, 2623, 2624, 2625, 2626)
# The value of shipping_by that means the marketplace's own delivery fleet.
OWN_FLEET_LABEL = "Marketplace"
# Days by which the seller's promise is shorter than the customer's.
SELLER_SLA_BUFFER = 3

# Columns that the report defaults to zero when missing; no other amount is.
ZERO_FILLED = ("price", "shipping_fees", "original_shipping_fees")


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def has_status(status: Column | str, names: Iterable[str]) -> Column:
    """Whether a status is one of the upper-case ``names``, ignoring case and surrounding blanks; never NULL."""
    return F.coalesce(F.upper(F.trim(_col(status))).isin(*names), F.lit(False))


def operating_date(
    status: Column | str, delivered_dt: Column | str, rejected_dt: Column | str
) -> Column:
    """The date an item stopped being operational, from its final status.

    The last delivery date for delivered, complete, returned and closed items,
    the last rejection date for rejected ones, otherwise NULL.
    """
    upper = F.upper(_col(status))
    return F.when(upper.isin(*OPERATING_ON_DELIVERY), _col(delivered_dt)).when(
        upper == F.lit(OPERATING_ON_REJECTION), _col(rejected_dt)
    )


def order_channel(
    mobile_flag: Column | str, store_key: Column | str, store_name: Column | str
) -> Column:
    """``App`` or ``Website`` by the order's device flag, suffixed by the store.

    When a retail-app store matched, ``_<store_name>`` is appended as stored;
    a matched store with a NULL name gives NULL. A flag other than 1 or 0,
    NULL included, gives NULL.
    """
    flag, key, name = _col(mobile_flag), _col(store_key), _col(store_name)
    return (
        F.when((flag == 1) & key.isNull(), F.lit("App"))
        .when((flag == 1) & key.isNotNull(), F.concat(F.lit("App_"), name))
        .when((flag == 0) & key.isNull(), F.lit("Website"))
        .when((flag == 0) & key.isNotNull(), F.concat(F.lit("Website_"), name))
    )


def device_label(mobile_flag: Column | str) -> Column:
    """``App`` for flag 1, otherwise ``Website`` (NULL and unknown flags included)."""
    return F.when(_col(mobile_flag) == 1, F.lit("App")).otherwise(F.lit("Website"))


def seller_sla(sla_days: Column | str, buffer: int = SELLER_SLA_BUFFER) -> Column:
    """The seller's promise: ``buffer`` days shorter when positive, else unchanged.

    Zero, negative and NULL promises stay as they are; there is no clamping,
    so a one-day promise becomes ``1 - buffer``.
    """
    days = _col(sla_days)
    return F.when(F.coalesce(days, F.lit(0)) > 0, days - F.lit(buffer)).otherwise(days)


def fulfilment_model(
    seller_key: Column | str,
    shipping_by: Column | str,
    house_label_sellers: Iterable[int] = HOUSE_LABEL_SELLERS,
    own_fleet_label: str = OWN_FLEET_LABEL,
) -> Column:
    """Fulfilment model, first match wins.

    ``PL`` for a house-label seller, ``MDS`` when shipped by the marketplace's
    own fleet, ``FDS`` when shipped by the seller, ``OCF`` for third-party
    fulfilment, otherwise NULL. ``shipping_by`` is compared exactly.
    """
    by = _col(shipping_by)
    return (
        F.when(_col(seller_key).isin(*list(house_label_sellers)), F.lit("PL"))
        .when(by == F.lit(own_fleet_label), F.lit("MDS"))
        .when(by == F.lit("Seller"), F.lit("FDS"))
        .when(by == F.lit("OCF"), F.lit("OCF"))
    )


def delivered_flag(status: Column | str) -> Column:
    """1 when the upper-cased status is DELIVERED or COMPLETE, else 0 (NULL included)."""
    return F.when(F.upper(_col(status)).isin(*DELIVERED_STATUSES), F.lit(1)).otherwise(F.lit(0))


def zero_fill(column: Column | str, data_type: T.DataType | str = "decimal(12,2)") -> Column:
    """NULL becomes 0 of the column's own type, so decimals keep their scale."""
    return F.coalesce(_col(column), F.lit(0).cast(data_type))


def refresh_stamp(now: dt.datetime | None = None) -> Column:
    """The refresh time of a run as a zone-less timestamp in whole seconds.

    ``now`` fixes the value; by default it is the session's local clock,
    evaluated once per query.
    """
    if now is not None:
        return F.lit(now.replace(microsecond=0, tzinfo=None)).cast("timestamp_ntz")
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
