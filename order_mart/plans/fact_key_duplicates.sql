-- Sales items stored in more than one fact row: rows, distinct rows, versions, latest update.
WITH copies AS (
    SELECT *, COUNT(*) AS copy_count FROM sales_order_item_accum_facts GROUP BY ALL
)
SELECT sales_item_key,
       SUM(copy_count)::BIGINT AS rows,
       COUNT(*) AS distinct_rows,
       COUNT(DISTINCT item_updated_at_ts) AS versions,
       MAX(item_updated_at_ts) AS latest_update
FROM copies
GROUP BY sales_item_key
HAVING SUM(copy_count) > 1
