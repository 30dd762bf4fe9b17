-- Sales channel of each extracted item through the retail-app item, employee and store joins.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
)
SELECT e.sales_item_key,
       s.store_key,
       s.store_name,
       CASE WHEN e.mobile_order = 1 AND s.store_key IS NULL THEN 'App'
            WHEN e.mobile_order = 1 THEN 'App_' || s.store_name
            WHEN e.mobile_order = 0 AND s.store_key IS NULL THEN 'Website'
            WHEN e.mobile_order = 0 THEN 'Website_' || s.store_name END AS order_channel,
       CASE WHEN e.mobile_order = 1 THEN 'App' ELSE 'Website' END AS mobile_order
FROM extract e
LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
