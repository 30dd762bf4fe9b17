-- Pairs of products in two or more orders.
WITH held AS (SELECT DISTINCT order_key, product_key FROM sales_order_item_accum_facts WHERE product_key IS NOT NULL),
orders AS (SELECT product_key, count(*) AS n FROM held GROUP BY product_key),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_key = b.order_key AND a.product_key < b.product_key
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_key) FROM held) / (x.n * y.n) AS lift
FROM pairs JOIN orders x ON x.product_key = product_a JOIN orders y ON y.product_key = product_b
