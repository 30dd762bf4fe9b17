-- Ageing to 2023-06-01 in working days without weekends and holidays, by counting calendar days.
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
       CAST(c1.hol_n - c0.hol_n AS INTEGER) AS confirmation_to_date,
       CAST(c1.hol_n - c2.hol_n AS INTEGER) AS inprogress_to_date,
       CAST(c1.hol_n - c3.hol_n AS INTEGER) AS rts_to_date,
       CAST(c1.hol_n - c4.hol_n AS INTEGER) AS first_at_dc_to_date,
       CAST(c1.hol_n - c5.hol_n AS INTEGER) AS last_at_dc_to_date,
       CAST(c1.hol_n - c6.hol_n AS INTEGER) AS creation_to_date
FROM extract e
LEFT JOIN cal c0 ON c0.d = e.last_confirm_status_dt
LEFT JOIN cal c1 ON c1.d = DATE '2023-06-01'
LEFT JOIN cal c2 ON c2.d = e.last_inprogress_dt
LEFT JOIN cal c3 ON c3.d = e.last_ready_to_ship_dt
LEFT JOIN cal c4 ON c4.d = e.first_at_dc_dt
LEFT JOIN cal c5 ON c5.d = e.last_at_dc_dt
LEFT JOIN cal c6 ON c6.d = e.item_created_at_dt
