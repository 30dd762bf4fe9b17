-- Milestones of each item by date, the latest rows counting.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sales_item_key ORDER BY item_updated_at_ts DESC NULLS LAST) AS version
    FROM sales_order_item_accum_facts
),
items AS (
    SELECT sales_item_key AS item,
           max(last_placed_dt) AS placed, max(last_confirm_status_dt) AS confirmed, max(last_inprogress_dt) AS in_progress,
           max(last_ready_to_ship_dt) AS ready, max(first_at_dc_dt) AS dc1, max(last_at_dc_dt) AS dc2,
           max(last_shipped_dt) AS shipped, max(first_del_status_dt) AS del1, max(last_del_status_dt) AS del2,
           max(last_rej_status_dt) AS rejected, max(last_can_status_dt) AS canceled,
           max(last_being_returned_dt) AS being_returned, max(last_return_status_dt) AS returned
    FROM ranked WHERE version = 1 GROUP BY ALL
),
visits AS (
    SELECT DISTINCT * FROM (
        SELECT item, 1 AS place, 'placed' AS name, placed AS day FROM items
        UNION ALL SELECT item, 2, 'confirmed', confirmed FROM items
        UNION ALL SELECT item, 3, 'in_progress', in_progress FROM items
        UNION ALL SELECT item, 4, 'ready', ready FROM items
        UNION ALL SELECT item, 5, 'at_dc', dc1 FROM items
        UNION ALL SELECT item, 5, 'at_dc', dc2 FROM items
        UNION ALL SELECT item, 6, 'shipped', shipped FROM items
        UNION ALL SELECT item, 7, 'delivered', del1 FROM items
        UNION ALL SELECT item, 7, 'delivered', del2 FROM items
        UNION ALL SELECT item, 8, 'rejected', rejected FROM items
        UNION ALL SELECT item, 9, 'canceled', canceled FROM items
        UNION ALL SELECT item, 10, 'being_returned', being_returned FROM items
        UNION ALL SELECT item, 11, 'returned', returned FROM items
    ) WHERE day IS NOT NULL
),
paths AS (
    SELECT item, string_agg(name, '>' ORDER BY day, place) AS path, count(*) > count(DISTINCT name) AS has_loop,
           max(day) - min(day) AS days
    FROM visits GROUP BY item
)
SELECT coalesce(path, '') AS path, count(*) AS items, coalesce(has_loop, false) AS has_loop, avg(days) AS avg_days
FROM items LEFT JOIN paths USING (item) GROUP BY ALL
