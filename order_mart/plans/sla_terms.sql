-- Customer promise and the seller's promise, three days shorter when positive.
SELECT sales_item_key,
       sla_max_days AS customer_sla,
       CASE WHEN COALESCE(sla_max_days, 0) > 0 THEN sla_max_days - 3 ELSE sla_max_days END AS seller_sla
FROM sales_order_item_accum_facts
WHERE item_updated_at_dt >= DATE '2023-01-01'
