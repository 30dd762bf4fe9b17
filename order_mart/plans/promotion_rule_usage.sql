-- Per promotion rule: items and orders it was applied to, delivered items, and items with another rule too.
WITH uses AS (
    SELECT DISTINCT sales_item_key, order_key, status, sales_item_rules_applied AS list,
           trim(unnest(string_split(sales_item_rules_applied, ','))) AS rule_id
    FROM sales_order_item_accum_facts
),
counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY sales_item_key, order_key, status, list) AS named
    FROM uses WHERE rule_id <> ''
)
SELECT rule_id,
       COUNT(DISTINCT sales_item_key) AS items,
       COUNT(DISTINCT order_key) AS orders,
       COUNT(DISTINCT sales_item_key) FILTER (WHERE upper(status) IN ('DELIVERED', 'COMPLETE')) AS delivered_items,
       COUNT(DISTINCT sales_item_key) FILTER (WHERE named > 1) AS combined_items
FROM counted
GROUP BY rule_id
