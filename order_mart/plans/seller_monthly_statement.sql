-- Per seller and month: delivered value and commission, and the value of returned, closed or rejected items.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sales_item_key ORDER BY item_updated_at_ts DESC NULLS LAST) AS version
    FROM sales_order_item_accum_facts
),
items AS (
    SELECT sales_item_key,
           max(CASE WHEN upper(status) IN ('DELIVERED', 'COMPLETE', 'RETURNED', 'CLOSED') THEN last_del_status_dt
                    WHEN upper(status) = 'REJECTED' THEN last_rej_status_dt END) AS operating_dt,
           max(CASE WHEN upper(status) IN ('DELIVERED', 'COMPLETE') THEN 1 ELSE 0 END) AS delivered,
           max(seller_key) AS seller_id,
           coalesce(max(item_value), 0) AS item_value,
           coalesce(max(seller_commission), 0) AS commission
    FROM ranked WHERE version = 1 GROUP BY sales_item_key
)
SELECT seller_id,
       CAST(date_trunc('month', operating_dt) AS DATE) AS month,
       CAST(SUM(delivered) AS BIGINT) AS delivered_items,
       CAST(SUM(delivered * item_value) AS DECIMAL(22, 2)) AS delivered_value,
       CAST(SUM(delivered * commission) AS DECIMAL(22, 2)) AS commission,
       CAST(SUM(1 - delivered) AS BIGINT) AS lost_items,
       CAST(SUM((1 - delivered) * item_value) AS DECIMAL(22, 2)) AS lost_value
FROM items
WHERE delivered = 1 OR operating_dt IS NOT NULL
GROUP BY ALL
