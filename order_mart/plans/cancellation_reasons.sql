-- Per cancellation reason and sub-reason: cancelled rows, items and mean working days to cancel.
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
),
report AS (
    SELECT e.sales_item_key,
           e.item_created_at_dt AS creation_date,
           CASE WHEN e.mobile_order = 1 AND s.store_key IS NULL THEN 'App'
            WHEN e.mobile_order = 1 THEN 'App_' || s.store_name
            WHEN e.mobile_order = 0 AND s.store_key IS NULL THEN 'Website'
            WHEN e.mobile_order = 0 THEN 'Website_' || s.store_name END AS order_channel,
           CASE WHEN e.seller_key IN (2622, 2623, 2624, 2625, 2626) THEN 'PL'
            WHEN e.shipping_by = 'Marketplace' THEN 'MDS'
            WHEN e.shipping_by = 'Seller' THEN 'FDS'
            WHEN e.shipping_by = 'OCF' THEN 'OCF' END AS shipping_by_module,
           CASE WHEN upper(e.status) IN ('DELIVERED', 'COMPLETE') THEN 1 ELSE 0 END AS NIS_Value,
           COALESCE(e.price, 0) AS price,
           e.seller_key AS seller_id,
           e.sla_max_days AS customer_sla,
           CASE WHEN COALESCE(e.sla_max_days, 0) > 0 THEN e.sla_max_days - 3 ELSE e.sla_max_days END AS seller_sla,
           p.commercial_cat,
           CAST(cd.wk_n - cc.wk_n AS INTEGER) AS creation_to_delivered_wk,
           CAST(cd.hol_n - cc.hol_n AS INTEGER) AS creation_to_deliver,
           CAST(cd.hol_n - cp.hol_n AS INTEGER) AS placed_to_delivered,
           upper(trim(e.status)) AS final_status,
           e.last_can_status_reason,
           e.last_can_status_sub_reason,
           CAST(cx.hol_n - cc.hol_n AS INTEGER) AS creation_to_cancel,
           CAST(cx.hol_n - cf.hol_n AS INTEGER) AS confirmed_to_cancel
    FROM extract e
    LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
LEFT JOIN product p ON p.product_key = e.product_key
LEFT JOIN comm_sub_old o ON o.id = e.sales_item_key
LEFT JOIN comm_sub c ON c.sku = e.sku
    AND e.item_created_at_dt BETWEEN c.sub_start_date AND c.sub_end_date
    LEFT JOIN cal cc ON cc.d = e.item_created_at_dt
    LEFT JOIN cal cd ON cd.d = e.last_del_status_dt
    LEFT JOIN cal cp ON cp.d = e.last_placed_dt
    LEFT JOIN cal cx ON cx.d = e.last_can_status_dt
    LEFT JOIN cal cf ON cf.d = e.last_confirm_status_dt
)
SELECT last_can_status_reason,
       last_can_status_sub_reason,
       COUNT(*) AS cancelled_rows,
       COUNT(DISTINCT sales_item_key) AS items,
       AVG(creation_to_cancel) AS avg_creation_to_cancel,
       AVG(confirmed_to_cancel) AS avg_confirmed_to_cancel
FROM report
WHERE final_status IN ('CANCELED', 'CANCELLED')
GROUP BY last_can_status_reason, last_can_status_sub_reason
