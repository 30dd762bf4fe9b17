-- Sales items with more joined report rows than extract rows.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
joined AS (
    SELECT e.sales_item_key
    FROM extract e
    LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
LEFT JOIN product p ON p.product_key = e.product_key
LEFT JOIN comm_sub_old o ON o.id = e.sales_item_key
LEFT JOIN comm_sub c ON c.sku = e.sku
    AND e.item_created_at_dt BETWEEN c.sub_start_date AND c.sub_end_date
),
f AS (SELECT sales_item_key, COUNT(*) AS fact_rows FROM extract GROUP BY sales_item_key),
r AS (SELECT sales_item_key, COUNT(*) AS report_rows FROM joined GROUP BY sales_item_key),
a AS (SELECT item_key, COUNT(*) AS app_rows FROM retail_app_order_items GROUP BY item_key),
l AS (SELECT id, COUNT(*) AS legacy_rows FROM comm_sub_old GROUP BY id)
SELECT f.sales_item_key,
       f.fact_rows,
       r.report_rows,
       COALESCE(a.app_rows, 0) AS app_rows,
       COALESCE(l.legacy_rows, 0) AS legacy_rows
FROM f
JOIN r ON r.sales_item_key = f.sales_item_key
LEFT JOIN a ON a.item_key = f.sales_item_key
LEFT JOIN l ON l.id = f.sales_item_key
WHERE r.report_rows > f.fact_rows
