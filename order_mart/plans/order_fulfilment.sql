-- Per order: delivered items, delivery dates and days without Fridays and Saturdays until complete.
WITH ranked AS (
    SELECT *, upper(status) IN ('DELIVERED', 'COMPLETE') AS delivered,
           rank() OVER (PARTITION BY order_key, sales_item_key ORDER BY item_updated_at_ts DESC NULLS LAST) AS version
    FROM sales_order_item_accum_facts
),
orders AS (
    SELECT order_key,
           COUNT(DISTINCT sales_item_key) AS items,
           COUNT(DISTINCT sales_item_key) FILTER (WHERE delivered) AS delivered_items,
           MIN(last_del_status_dt) FILTER (WHERE delivered) AS first_delivery_dt,
           MAX(last_del_status_dt) FILTER (WHERE delivered) AS last_delivery_dt,
           COUNT(DISTINCT last_del_status_dt) FILTER (WHERE delivered) AS delivery_dates,
           MIN(item_created_at_dt) AS created
    FROM ranked WHERE version = 1 GROUP BY order_key
),
cal AS (
    SELECT CAST(t.d AS DATE) AS d,
           SUM(CASE WHEN isodow(t.d) NOT IN (5, 6) THEN 1 ELSE 0 END) OVER (ORDER BY t.d) AS n
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
)
SELECT order_key, items, delivered_items, items = delivered_items AS fully_delivered,
       first_delivery_dt, last_delivery_dt, delivery_dates,
       CAST(CASE WHEN items = delivered_items THEN b.n - a.n END AS INTEGER) AS creation_to_complete_wk
FROM orders
LEFT JOIN cal a ON a.d = created
LEFT JOIN cal b ON b.d = last_delivery_dt
