-- Share of items undelivered after each number of days without Fridays and Saturdays.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sales_item_key ORDER BY item_updated_at_ts DESC NULLS LAST) AS version,
           CASE WHEN seller_key IN (2622, 2623, 2624, 2625, 2626) THEN 0 WHEN shipping_by = 'Marketplace' THEN 1
                WHEN shipping_by = 'Seller' THEN 2 WHEN shipping_by = 'OCF' THEN 3 ELSE 4 END AS model,
           coalesce(upper(trim(status)) IN ('DELIVERED', 'COMPLETE', 'RETURNED', 'CLOSED', 'REJECTED', 'CANCELED', 'CANCELLED'), false) AS final
    FROM sales_order_item_accum_facts
),
items AS (
    SELECT min(item_created_at_dt) AS c, min(last_del_status_dt) AS d, min(last_can_status_dt) AS can, min(last_rej_status_dt) AS rej,
           bool_and(final) AS closed, min(model) AS model
    FROM ranked WHERE version = 1 GROUP BY sales_item_key
),
ends AS (
    SELECT model, c, coalesce(d <= least(can, rej, DATE '2023-06-01'), false) AS delivered,
           CASE WHEN d <= least(can, rej, DATE '2023-06-01') THEN d ELSE least(can, rej, DATE '2023-06-01') END AS e
    FROM items WHERE c <= DATE '2023-06-01' AND NOT (closed AND d IS NULL AND can IS NULL AND rej IS NULL)
),
cal AS (
    SELECT CAST(t.d AS DATE) AS d, SUM(CASE WHEN isodow(t.d) NOT IN (5, 6) THEN 1 ELSE 0 END) OVER (ORDER BY t.d) AS n
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
times AS (
    SELECT model, delivered, greatest(b.n - a.n, 0) AS days FROM ends JOIN cal a ON a.d = c JOIN cal b ON b.d = e
),
steps AS (
    SELECT t.model, t.days, count(*) AS delivered,
           (SELECT count(*) FROM times o WHERE o.model = t.model AND o.days >= t.days) AS at_risk
    FROM times t WHERE t.delivered GROUP BY t.model, t.days
)
SELECT CASE model WHEN 0 THEN 'PL' WHEN 1 THEN 'MDS' WHEN 2 THEN 'FDS' WHEN 3 THEN 'OCF' END AS shipping_by_module,
       CAST(days AS INTEGER) AS days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY model ORDER BY days) AS undelivered_share
FROM steps
