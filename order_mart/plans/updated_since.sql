-- The run-window extract: every fact column of the rows updated on or after 2023-01-01.
SELECT * FROM sales_order_item_accum_facts
WHERE item_updated_at_dt >= DATE '2023-01-01'
