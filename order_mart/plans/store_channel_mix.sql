-- Per matched retail store: rows sold by app, by website and unlabelled.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
rows AS (
    SELECT s.store_key, s.store_name, CASE WHEN e.mobile_order = 1 AND s.store_key IS NULL THEN 'App'
            WHEN e.mobile_order = 1 THEN 'App_' || s.store_name
            WHEN e.mobile_order = 0 AND s.store_key IS NULL THEN 'Website'
            WHEN e.mobile_order = 0 THEN 'Website_' || s.store_name END AS order_channel
    FROM extract e
    LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
)
SELECT store_key, store_name,
       COUNT(*) FILTER (WHERE starts_with(order_channel, 'App_')) AS app_rows,
       COUNT(*) FILTER (WHERE starts_with(order_channel, 'Website_')) AS website_rows,
       COUNT(*) FILTER (WHERE order_channel IS NULL) AS unlabelled_rows
FROM rows
WHERE store_key IS NOT NULL
GROUP BY store_key, store_name
