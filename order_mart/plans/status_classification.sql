-- Operating date and delivered flag from the final status.
SELECT e.sales_item_key,
       e.status,
       CASE WHEN upper(e.status) IN ('DELIVERED', 'COMPLETE', 'RETURNED', 'CLOSED') THEN e.last_del_status_dt
            WHEN upper(e.status) = 'REJECTED' THEN e.last_rej_status_dt END AS operating_dt,
       CAST(CASE WHEN upper(e.status) IN ('DELIVERED', 'COMPLETE') THEN 1 ELSE 0 END AS INTEGER) AS NIS_Value
FROM sales_order_item_accum_facts e
WHERE e.item_updated_at_dt >= DATE '2023-01-01'
