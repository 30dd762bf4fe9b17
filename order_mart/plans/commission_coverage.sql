-- Covered stretches per SKU: a period opens one if no earlier period reaches the day before it.
WITH usable AS (
    SELECT DISTINCT sku, sub_start_date AS a, sub_end_date AS b FROM comm_sub WHERE sub_start_date <= sub_end_date
),
marked AS (
    SELECT *, coalesce(a > max(b) OVER (PARTITION BY sku ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, true) AS opens
    FROM usable
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY sku ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS stretch FROM marked
),
stretches AS (
    SELECT sku, stretch, min(a) AS covered_from, max(b) AS covered_to, count(*) AS periods FROM numbered GROUP BY ALL
),
-- Days on which the number of open periods changes, and those until the next change.
days AS (SELECT sku, a AS day FROM usable UNION SELECT sku, b + 1 FROM usable),
pieces AS (SELECT sku, day, lead(day) OVER (PARTITION BY sku ORDER BY day) - day AS length FROM days),
shared AS (
    SELECT p.sku, p.day, p.length FROM pieces p JOIN usable u ON u.sku = p.sku AND p.day BETWEEN u.a AND u.b
    GROUP BY ALL HAVING count(*) > 1
),
following AS (SELECT *, lead(covered_from) OVER (PARTITION BY sku ORDER BY covered_from) AS next_from FROM stretches)
SELECT sku, covered_from, covered_to, periods,
       coalesce((SELECT sum(length) FROM shared s WHERE s.sku = f.sku AND s.day BETWEEN f.covered_from AND f.covered_to), 0) AS overlap_days,
       next_from - covered_to - 1 AS gap_days,
       (SELECT count(DISTINCT sales_item_key) FROM sales_order_item_accum_facts i
        WHERE i.sku = f.sku AND i.item_created_at_dt > f.covered_to
          AND (f.next_from IS NULL OR i.item_created_at_dt < f.next_from)) AS uncovered_items
FROM following f
