-- Product categories and material of each extracted item.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
)
SELECT e.sales_item_key,
       e.product_key,
       p.commercial_cat,
       p.commercial_sub_cat AS commercial_subcat,
       p.commercial_sub_sub_cat AS commercial_sub_subcat,
       p.commercial_material
FROM extract e
LEFT JOIN product p ON p.product_key = e.product_key
