-- Row counts after the extract and after the six joins, and matches per lookup.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
joined AS (
    SELECT e.seller_key, s.store_key, s.store_name, p.product_key AS p_key, o.id AS legacy_id, c.sku AS sub_sku
    FROM extract e
    LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
LEFT JOIN product p ON p.product_key = e.product_key
LEFT JOIN comm_sub_old o ON o.id = e.sales_item_key
LEFT JOIN comm_sub c ON c.sku = e.sku
    AND e.item_created_at_dt BETWEEN c.sub_start_date AND c.sub_end_date
)
SELECT (SELECT COUNT(*) FROM extract) AS extract_rows,
       COUNT(*) AS report_rows,
       COUNT(store_key) AS store_matched,
       COUNT(*) FILTER (WHERE store_key IS NOT NULL AND store_name IS NOT NULL) AS store_named,
       COUNT(p_key) AS product_matched,
       COUNT(legacy_id) AS legacy_matched,
       COUNT(sub_sku) AS period_matched,
       COUNT(*) FILTER (WHERE seller_key IN (2622, 2623, 2624, 2625, 2626)) AS pl_rows
FROM joined
