-- Fulfilment model: house label, own fleet, seller-shipped or third party.
SELECT e.sales_item_key,
       e.seller_key AS seller_id,
       e.shipping_by,
       CASE WHEN e.seller_key IN (2622, 2623, 2624, 2625, 2626) THEN 'PL'
            WHEN e.shipping_by = 'Marketplace' THEN 'MDS'
            WHEN e.shipping_by = 'Seller' THEN 'FDS'
            WHEN e.shipping_by = 'OCF' THEN 'OCF' END AS shipping_by_module
FROM sales_order_item_accum_facts e
WHERE e.item_updated_at_dt >= DATE '2023-01-01'
