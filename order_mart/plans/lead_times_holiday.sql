-- Lead times in working days without weekends (Friday, Saturday) and holidays, by counting calendar days.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
holiday_dates AS (
    SELECT DISTINCT holiday_date AS d FROM public_holidays
    WHERE holiday_date IS NOT NULL
),
calendar_days AS (
    SELECT CAST(t.d AS DATE) AS d
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
cal AS (
    -- Running counts of calendar days: non-weekend days, and days that are
    -- neither weekend nor holiday. Working days in (a, b] = n(b) - n(a).
    SELECT c.d,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS wk_n,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) AND h.d IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS hol_n
    FROM calendar_days c LEFT JOIN holiday_dates h ON h.d = c.d
)
SELECT e.sales_item_key,
       CAST(c1.hol_n - c0.hol_n AS INTEGER) AS places_to_confirmed,
       CAST(c2.hol_n - c1.hol_n AS INTEGER) AS confirmed_to_inprogress,
       CAST(c3.hol_n - c2.hol_n AS INTEGER) AS inprogress_to_rts,
       CAST(c4.hol_n - c3.hol_n AS INTEGER) AS rts_to_delivered,
       CAST(c5.hol_n - c3.hol_n AS INTEGER) AS rts_to_atdc,
       CAST(c4.hol_n - c0.hol_n AS INTEGER) AS placed_to_delivered,
       CAST(c4.hol_n - c1.hol_n AS INTEGER) AS confirmed_to_delivered,
       CAST(c4.hol_n - c5.hol_n AS INTEGER) AS atdc_to_delivered,
       CAST(c4.hol_n - c2.hol_n AS INTEGER) AS inprogress_to_delivered,
       CAST(c1.hol_n - c6.hol_n AS INTEGER) AS creation_to_confirmed,
       CAST(c7.hol_n - c3.hol_n AS INTEGER) AS rts_to_shipped,
       CAST(c4.hol_n - c7.hol_n AS INTEGER) AS shipped_to_deliver,
       CAST(c4.hol_n - c6.hol_n AS INTEGER) AS creation_to_deliver,
       CAST(c8.hol_n - c6.hol_n AS INTEGER) AS creation_to_reject,
       CAST(c10.hol_n - c9.hol_n AS INTEGER) AS beingreturned_to_returned,
       CAST(c11.hol_n - c6.hol_n AS INTEGER) AS creation_to_cancel,
       CAST(c11.hol_n - c1.hol_n AS INTEGER) AS confirmed_to_cancel
FROM extract e
LEFT JOIN cal c0 ON c0.d = e.last_placed_dt
LEFT JOIN cal c1 ON c1.d = e.last_confirm_status_dt
LEFT JOIN cal c2 ON c2.d = e.last_inprogress_dt
LEFT JOIN cal c3 ON c3.d = e.last_ready_to_ship_dt
LEFT JOIN cal c4 ON c4.d = e.last_del_status_dt
LEFT JOIN cal c5 ON c5.d = e.first_at_dc_dt
LEFT JOIN cal c6 ON c6.d = e.item_created_at_dt
LEFT JOIN cal c7 ON c7.d = e.last_shipped_dt
LEFT JOIN cal c8 ON c8.d = e.last_rej_status_dt
LEFT JOIN cal c9 ON c9.d = e.last_being_returned_dt
LEFT JOIN cal c10 ON c10.d = e.last_return_status_dt
LEFT JOIN cal c11 ON c11.d = e.last_can_status_dt
