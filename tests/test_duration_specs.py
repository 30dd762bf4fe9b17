"""The duration lists, re-stated independently as milestone letters.

Letters: C creation, P placed, F confirmed, I in progress, R ready to ship,
A first at DC, L last at DC, S shipped, D delivered, J rejected, X cancelled,
B being returned, T returned, H DC scheduled, K DC cancelled, N DC returned,
Q DC rejected, Z DC returned to seller, @ the as-of date.
"""

from __future__ import annotations

from order_mart.operators.durations import (
    AGEING_HOLIDAY,
    AGEING_WEEKEND,
    AS_OF,
    LEAD_TIMES_HOLIDAY,
    LEAD_TIMES_WEEKEND,
)
from order_mart.plans.report import REPORT_COLUMNS

LETTERS = {
    "C": "item_created_at_dt",
    "P": "last_placed_dt",
    "F": "last_confirm_status_dt",
    "I": "last_inprogress_dt",
    "R": "last_ready_to_ship_dt",
    "A": "first_at_dc_dt",
    "L": "last_at_dc_dt",
    "S": "last_shipped_dt",
    "D": "last_del_status_dt",
    "J": "last_rej_status_dt",
    "X": "last_can_status_dt",
    "B": "last_being_returned_dt",
    "T": "last_return_status_dt",
    "H": "last_dc_scheduled_dt",
    "K": "last_dc_canceled_dt",
    "N": "last_dc_returned_dt",
    "Q": "last_dc_rejected_dt",
    "Z": "last_dc_returned_to_seller_dt",
    "@": AS_OF,
}

HOLIDAY = (
    "places_to_confirmed PF, confirmed_to_inprogress FI, inprogress_to_rts IR, rts_to_delivered RD, "
    "rts_to_atdc RA, placed_to_delivered PD, confirmed_to_delivered FD, atdc_to_delivered AD, "
    "inprogress_to_delivered ID, creation_to_confirmed CF, rts_to_shipped RS, shipped_to_deliver SD, "
    "creation_to_deliver CD, creation_to_reject CJ, beingreturned_to_returned BT, creation_to_cancel CX, "
    "confirmed_to_cancel FX, confirmation_to_date F@, inprogress_to_date I@, rts_to_date R@, "
    "first_at_dc_to_date A@, last_at_dc_to_date L@, creation_to_date C@"
)
WEEKEND = (
    "atdc_to_dccanceled_wk AK, atdc_to_dcreturned_wk AN, atdc_to_dcscheduled_wk AH, atdc_to_delivered_wk AD, "
    "atdc_to_rejection_wk AJ, atdc_to_returned_wk AT, beingreturn_to_dcreturned_wk BN, "
    "beingreturn_to_returned_wk BJ, creation_to_atdc_wk CA, creation_to_canceled_wk CX, "
    "creation_to_confirmed_wk CF, creation_to_dcreturned_wk CN, creation_to_delivered_wk CD, "
    "creation_to_rejection_wk CJ, creation_to_returned_wk CT, dccancled_to_dcreturntoseller_wk KZ, "
    "dcrejected_to_dcreturntoseller_wk QZ, dcreturned_to_dcreturntoseller_wk NZ, "
    "inprogress_to_readytoship_wk IR, inprogress_to_delivered_wk ID, readytoship_to_atdc_wk RA, "
    "readytoship_to_delivered_wk RD, rejected_to_dcrejected_wk JQ, returned_to_dcreturned_wk TN, "
    "beingreturned_to_returntoseller_wk BZ, confirmed_to_inprogess_wk FI, atdc_to_today_wk A@, "
    "confirmed_to_today_wk F@, creation_to_today_wk C@, rts_to_today_wk R@"
)


def parse(text: str) -> set[tuple[str, str, str]]:
    out = set()
    for item in text.split(", "):
        name, pair = item.split()
        out.add((name, LETTERS[pair[0]], LETTERS[pair[1]]))
    return out


def test_holiday_durations():
    assert set(LEAD_TIMES_HOLIDAY + AGEING_HOLIDAY) == parse(HOLIDAY)


def test_weekend_durations():
    assert set(LEAD_TIMES_WEEKEND + AGEING_WEEKEND) == parse(WEEKEND)


def test_deliberate_oddities_are_kept():
    weekend = {n: (s, e) for n, s, e in LEAD_TIMES_WEEKEND}
    holiday = {n: (s, e) for n, s, e in LEAD_TIMES_HOLIDAY}
    assert weekend["beingreturn_to_returned_wk"][1] == "last_rej_status_dt"
    assert holiday["beingreturned_to_returned"][1] == "last_return_status_dt"
    sources = dict(REPORT_COLUMNS)
    assert sources["creation_date"] == sources["creation_date_dt"] == "item_created_at_dt"
    for misspelt in ("places_to_confirmed", "dccancled_to_dcreturntoseller_wk", "confirmed_to_inprogess_wk"):
        assert misspelt in sources
