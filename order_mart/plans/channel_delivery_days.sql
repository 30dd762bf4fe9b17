-- Sales channel and weekend-free creation-to-delivery days, by counting calendar days.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
holiday_dates AS (
    SELECT DISTINCT holiday_date AS d FROM public_holidays WHERE holiday_date IS NOT NULL
),
calendar_days AS (
    SELECT CAST(t.d AS DATE) AS d
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
cal AS (
    -- Running counts of calendar days: non-weekend days (Friday and Saturday
    -- are the weekend), and days that are neither weekend nor holiday.
    SELECT c.d,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS wk_n,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) AND h.d IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS hol_n
    FROM calendar_days c LEFT JOIN holiday_dates h ON h.d = c.d
)
SELECT e.sales_item_key,
       CASE WHEN e.mobile_order = 1 AND s.store_key IS NULL THEN 'App'
            WHEN e.mobile_order = 1 THEN 'App_' || s.store_name
            WHEN e.mobile_order = 0 AND s.store_key IS NULL THEN 'Website'
            WHEN e.mobile_order = 0 THEN 'Website_' || s.store_name END AS order_channel,
       CAST(d.wk_n - c.wk_n AS INTEGER) AS creation_to_delivered_wk
FROM extract e
LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
LEFT JOIN cal c ON c.d = e.item_created_at_dt
LEFT JOIN cal d ON d.d = e.last_del_status_dt
