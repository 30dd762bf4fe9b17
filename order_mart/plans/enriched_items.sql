-- The extract through the six left joins in written order, with each lookup's key.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
)
SELECT e.sales_item_key,
       i.item_key AS app_item_key,
       i.client_key AS app_client_key,
       m.store_key AS employee_store_key,
       s.store_key,
       p.product_key,
       o.id AS legacy_id,
       c.sku AS sub_sku,
       c.sub_start_date,
       c.sub_end_date
FROM extract e
LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
LEFT JOIN product p ON p.product_key = e.product_key
LEFT JOIN comm_sub_old o ON o.id = e.sales_item_key
LEFT JOIN comm_sub c ON c.sku = e.sku
    AND e.item_created_at_dt BETWEEN c.sub_start_date AND c.sub_end_date
