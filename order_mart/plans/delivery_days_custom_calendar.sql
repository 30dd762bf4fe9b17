-- Creation-to-delivery days with a Saturday-Sunday weekend and the 2023 holidays only.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
holiday_dates AS (
    SELECT DISTINCT holiday_date AS d FROM public_holidays
    WHERE holiday_date IS NOT NULL AND year(holiday_date) = 2023
),
calendar_days AS (
    SELECT CAST(t.d AS DATE) AS d
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
cal AS (
    -- Running counts of calendar days: non-weekend days, and days that are
    -- neither weekend nor holiday. Working days in (a, b] = n(b) - n(a).
    SELECT c.d,
           SUM(CASE WHEN isodow(c.d) NOT IN (6, 7) THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS wk_n,
           SUM(CASE WHEN isodow(c.d) NOT IN (6, 7) AND h.d IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS hol_n
    FROM calendar_days c LEFT JOIN holiday_dates h ON h.d = c.d
)
SELECT e.sales_item_key,
       e.item_created_at_dt AS creation_date,
       e.last_del_status_dt AS last_deliver_date,
       CAST(d.wk_n - c.wk_n AS INTEGER) AS days_wk,
       CAST(d.hol_n - c.hol_n AS INTEGER) AS days_hol
FROM extract e
LEFT JOIN cal c ON c.d = e.item_created_at_dt
LEFT JOIN cal d ON d.d = e.last_del_status_dt
