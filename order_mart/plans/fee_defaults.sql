-- Price and shipping fees with NULL as zero; the discount as stored.
SELECT sales_item_key,
       CAST(COALESCE(price, 0) AS DECIMAL(12, 2)) AS price,
       CAST(COALESCE(shipping_fees, 0) AS DECIMAL(12, 2)) AS shipping_fees,
       CAST(COALESCE(original_shipping_fees, 0) AS DECIMAL(12, 2)) AS original_shipping_fees,
       discount_amount
FROM sales_order_item_accum_facts
WHERE item_updated_at_dt >= DATE '2023-01-01'
