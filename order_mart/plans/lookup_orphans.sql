-- Distinct lookup keys used by the extract and those missing from their lookup.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
used_clients AS (
    SELECT DISTINCT i.client_key AS k FROM retail_app_order_items i
    WHERE i.client_key IS NOT NULL AND i.item_key IN (SELECT sales_item_key FROM extract)
),
used_stores AS (
    SELECT DISTINCT m.store_key AS k FROM retail_app_employees m
    WHERE m.store_key IS NOT NULL AND m.client_key IN (SELECT k FROM used_clients)
),
used_products AS (SELECT DISTINCT product_key AS k FROM extract WHERE product_key IS NOT NULL),
used_skus AS (SELECT DISTINCT sku AS k FROM extract WHERE sku IS NOT NULL)
SELECT 'retail_app_employees' AS lookup, COUNT(*) AS used_keys,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM retail_app_employees x WHERE x.client_key = u.k)) AS orphan_keys
FROM used_clients u
UNION ALL
SELECT 'retail_app_stores', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM retail_app_stores x WHERE x.store_key = u.k))
FROM used_stores u
UNION ALL
SELECT 'product', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product x WHERE x.product_key = u.k))
FROM used_products u
UNION ALL
SELECT 'comm_sub', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM comm_sub x WHERE x.sku = u.k))
FROM used_skus u
