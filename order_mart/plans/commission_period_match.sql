-- Commission periods of the item's SKU that contain its creation date.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
)
SELECT e.sales_item_key,
       e.sku,
       e.item_created_at_dt,
       c.sub_start_date,
       c.sub_end_date
FROM extract e
LEFT JOIN comm_sub c ON c.sku = e.sku
    AND e.item_created_at_dt BETWEEN c.sub_start_date AND c.sub_end_date
