-- Per extracted item: rows, legacy-id matches and rows left by a left join on the id.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
f AS (SELECT sales_item_key, COUNT(*) AS fact_rows FROM extract GROUP BY sales_item_key),
l AS (SELECT id, COUNT(*) AS legacy_matches FROM comm_sub_old GROUP BY id)
SELECT f.sales_item_key,
       f.fact_rows,
       COALESCE(l.legacy_matches, 0) AS legacy_matches,
       f.fact_rows * GREATEST(COALESCE(l.legacy_matches, 0), 1) AS joined_rows
FROM f LEFT JOIN l ON l.id = f.sales_item_key
