-- The best candidate period of each item row, by rank.
WITH items AS (
    SELECT row_number() OVER () AS id, * FROM sales_order_item_accum_facts WHERE item_updated_at_dt >= DATE '2023-01-01'
),
ranked AS (
    SELECT i.id, p.sub_start_date, p.sub_end_date,
           row_number() OVER (PARTITION BY i.id ORDER BY coalesce(p.sub_end_date >= i.item_created_at_dt, false) DESC,
                              p.sub_start_date DESC, p.sub_end_date DESC NULLS FIRST) AS place
    FROM items i JOIN comm_sub p ON p.sku = i.sku AND p.sub_start_date <= i.item_created_at_dt
    WHERE p.sub_end_date IS NULL OR p.sub_end_date >= p.sub_start_date
)
SELECT i.sales_item_key, i.sku, i.item_created_at_dt, i.seller_commission, r.sub_start_date, r.sub_end_date,
       CASE WHEN r.id IS NULL THEN 'none' WHEN r.sub_end_date IS NULL THEN 'open'
            WHEN r.sub_end_date < i.item_created_at_dt THEN 'lapsed' ELSE 'in_force' END AS coverage,
       CASE WHEN r.sub_end_date < i.item_created_at_dt THEN i.item_created_at_dt - r.sub_end_date END AS lapsed_days
FROM items i LEFT JOIN ranked r ON r.id = i.id AND r.place = 1
