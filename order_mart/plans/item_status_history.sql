-- Periods of equal status per item, each up to the start of the next.
WITH versions AS (
    SELECT sales_item_key, item_updated_at_ts AS ts, max(status) AS status
    FROM sales_order_item_accum_facts GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sales_item_key ORDER BY ts NULLS FIRST) AS n FROM versions
),
starts AS (
    SELECT v.*, row_number() OVER (PARTITION BY v.sales_item_key ORDER BY v.n) AS period
    FROM numbered v LEFT JOIN numbered before ON before.sales_item_key = v.sales_item_key AND before.n = v.n - 1
    WHERE v.n = 1 OR upper(v.status) IS DISTINCT FROM upper(before.status)
)
SELECT s.sales_item_key, s.status, s.ts AS valid_from, after.ts AS valid_to, after.n IS NULL AS is_current
FROM starts s LEFT JOIN starts after ON after.sales_item_key = s.sales_item_key AND after.period = s.period + 1
