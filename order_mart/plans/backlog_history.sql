-- Items opened, closed and open at the end of each day, per fulfilment model.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sales_item_key ORDER BY item_updated_at_ts DESC NULLS LAST) AS version
    FROM sales_order_item_accum_facts
),
items AS (
    SELECT sales_item_key,
           min(item_created_at_dt) AS opened,
           bool_and(coalesce(upper(trim(status)), '') IN
               ('DELIVERED', 'COMPLETE', 'CLOSED', 'RETURNED', 'REJECTED', 'CANCELED', 'CANCELLED')) AS done,
           max(last_status_dt) AS status_dt,
           min(CASE WHEN seller_key IN (2622, 2623, 2624, 2625, 2626) THEN 1
                    WHEN shipping_by = 'Marketplace' THEN 2
                    WHEN shipping_by = 'Seller' THEN 3
                    WHEN shipping_by = 'OCF' THEN 4 ELSE 5 END) AS model
    FROM ranked WHERE version = 1 GROUP BY sales_item_key
),
spans AS (
    SELECT model, opened,
           CASE WHEN done THEN greatest(opened, coalesce(status_dt, opened)) END AS closed
    FROM items
),
days AS (
    SELECT CAST(t.d AS DATE) AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-02', INTERVAL 1 DAY) t(d)
)
SELECT d AS backlog_date,
       CASE model WHEN 1 THEN 'PL' WHEN 2 THEN 'MDS' WHEN 3 THEN 'FDS' WHEN 4 THEN 'OCF' END AS shipping_by_module,
       COUNT(*) FILTER (WHERE opened = d) AS opened,
       COUNT(*) FILTER (WHERE closed = d) AS closed,
       COUNT(*) FILTER (WHERE opened <= d AND (closed IS NULL OR closed > d)) AS open_items
FROM days CROSS JOIN spans
GROUP BY d, model
