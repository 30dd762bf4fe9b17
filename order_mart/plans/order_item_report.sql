-- The 166-column order-item report: the six left joins in written order, the rules, and
-- durations by counting calendar days. last_refresh_time is the clock and is not compared.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
holiday_dates AS (
    SELECT DISTINCT holiday_date AS d FROM public_holidays WHERE holiday_date IS NOT NULL
),
calendar_days AS (
    SELECT CAST(t.d AS DATE) AS d
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
cal AS (
    SELECT c.d,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS wk_n,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) AND h.d IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS hol_n
    FROM calendar_days c LEFT JOIN holiday_dates h ON h.d = c.d
)
SELECT e.sales_item_key AS sales_item_key,
       e.order_key AS order_key,
       e.item_created_at_dt AS creation_date,
       e.item_updated_at_ts AS item_updated_at_ts,
       e.item_updated_at_dt AS item_updated_at_dt,
       CASE WHEN upper(e.status) IN ('DELIVERED', 'COMPLETE', 'RETURNED', 'CLOSED') THEN e.last_del_status_dt
                WHEN upper(e.status) = 'REJECTED' THEN e.last_rej_status_dt END AS operating_dt,
       e.last_confirm_status_dt AS last_confirm_status_dt,
       CASE WHEN e.mobile_order = 1 AND s.store_key IS NULL THEN 'App'
                WHEN e.mobile_order = 1 THEN 'App_' || s.store_name
                WHEN e.mobile_order = 0 AND s.store_key IS NULL THEN 'Website'
                WHEN e.mobile_order = 0 THEN 'Website_' || s.store_name END AS order_channel,
       e.sla_max_days AS customer_sla,
       CASE WHEN COALESCE(e.sla_max_days, 0) > 0 THEN e.sla_max_days - 3 ELSE e.sla_max_days END AS seller_sla,
       e.region_name AS region_name,
       e.last_status AS last_status,
       CAST(COALESCE(e.price, 0) AS DECIMAL(12, 2)) AS price,
       e.sku AS sku,
       e.url_key AS url_key,
       e.seller_key AS seller_id,
       e.seller_name_eg AS seller_name,
       CAST(COALESCE(e.shipping_fees, 0) AS DECIMAL(12, 2)) AS shipping_fees,
       CAST(COALESCE(e.original_shipping_fees, 0) AS DECIMAL(12, 2)) AS original_shipping_fees,
       CASE WHEN e.seller_key IN (2622, 2623, 2624, 2625, 2626) THEN 'PL'
                WHEN e.shipping_by = 'Marketplace' THEN 'MDS'
                WHEN e.shipping_by = 'Seller' THEN 'FDS'
                WHEN e.shipping_by = 'OCF' THEN 'OCF' END AS shipping_by_module,
       e.shipping_by AS shipping_by,
       e.status AS status,
       p.commercial_cat AS commercial_cat,
       p.commercial_sub_cat AS commercial_subcat,
       p.commercial_sub_sub_cat AS commercial_sub_subcat,
       e.last_status_dt AS last_status_dt,
       e.last_actual_status_dt AS last_actual_status_dt,
       e.last_actual_dc_status_dt AS last_actual_dc_status_dt,
       e.last_dc_status AS last_dc_status,
       e.last_dc_status_not_blank AS last_dc_status_not_blank,
       e.last_status_not_blank AS last_status_not_blank,
       e.payment_method AS payment_method,
       e.seller_commission AS seller_commission,
       CAST(CASE WHEN upper(e.status) IN ('DELIVERED', 'COMPLETE') THEN 1 ELSE 0 END AS INTEGER) AS NIS_Value,
       e.discount_amount AS discount_amount,
       e.sales_item_rules_applied AS sales_item_rules_applied,
       e.coupon_rule_key AS coupon_rule_key,
       e.coupon_code AS coupon_code,
       e.coupon_rule_name AS coupon_rule_name,
       e.coupon_type AS coupon_type,
       e.coupon_rule_discount_amount AS coupon_rule_discount_amount,
       e.coupon_rule_action AS coupon_rule_action,
       e.last_del_status_dt AS last_deliver_date,
       e.last_rej_status_dt AS last_reject_date,
       e.last_return_status_dt AS last_return_status_dt,
       e.last_can_status_dt AS last_cancel_date,
       e.last_ready_to_ship_dt AS last_ready_to_ship_dt,
       e.last_being_returned_dt AS last_being_returned_dt,
       e.last_at_dc_dt AS last_at_dc_dt,
       e.first_at_dc_dt AS first_at_dc_dt,
       e.last_being_fixed_dt AS last_being_fixed_dt,
       e.last_refunded_dt AS last_refunded_dt,
       e.last_shipped_dt AS last_shipped_dt,
       e.last_inprogress_dt AS last_inprogress_dt,
       e.last_being_exchanged_dt AS last_being_exchanged_dt,
       e.last_dc_canceled_dt AS last_dc_canceled_dt,
       e.last_dc_returned_to_seller_dt AS last_dc_returned_to_seller_dt,
       e.last_dc_scheduled_dt AS last_dc_scheduled_dt,
       e.last_dc_returned_dt AS last_dc_returned_dt,
       e.last_c_delivered_dt AS last_c_delivered_dt,
       e.last_dc_received_dt AS last_dc_received_dt,
       e.last_dc_intransit_dt AS last_dc_intransit_dt,
       e.last_dc_rejected_dt AS last_dc_rejected_dt,
       e.last_placed_dt AS last_placed_dt,
       CAST(k1.hol_n - k0.hol_n AS INTEGER) AS confirmation_to_date,
       CAST(k1.hol_n - k2.hol_n AS INTEGER) AS inprogress_to_date,
       CAST(k1.hol_n - k3.hol_n AS INTEGER) AS rts_to_date,
       CAST(k1.hol_n - k4.hol_n AS INTEGER) AS first_at_dc_to_date,
       CAST(k1.hol_n - k5.hol_n AS INTEGER) AS last_at_dc_to_date,
       CAST(k1.hol_n - k6.hol_n AS INTEGER) AS creation_to_date,
       CAST(k0.hol_n - k7.hol_n AS INTEGER) AS places_to_confirmed,
       CAST(k2.hol_n - k0.hol_n AS INTEGER) AS confirmed_to_inprogress,
       CAST(k3.hol_n - k2.hol_n AS INTEGER) AS inprogress_to_rts,
       CAST(k8.hol_n - k3.hol_n AS INTEGER) AS rts_to_delivered,
       CAST(k4.hol_n - k3.hol_n AS INTEGER) AS rts_to_atdc,
       CAST(k8.hol_n - k7.hol_n AS INTEGER) AS placed_to_delivered,
       CAST(k8.hol_n - k0.hol_n AS INTEGER) AS confirmed_to_delivered,
       CAST(k8.hol_n - k4.hol_n AS INTEGER) AS atdc_to_delivered,
       CAST(k8.hol_n - k2.hol_n AS INTEGER) AS inprogress_to_delivered,
       CAST(k14.wk_n - k4.wk_n AS INTEGER) AS atdc_to_dccanceled_wk,
       CAST(k15.wk_n - k4.wk_n AS INTEGER) AS atdc_to_dcreturned_wk,
       CAST(k16.wk_n - k4.wk_n AS INTEGER) AS atdc_to_dcscheduled_wk,
       CAST(k8.wk_n - k4.wk_n AS INTEGER) AS atdc_to_delivered_wk,
       CAST(k10.wk_n - k4.wk_n AS INTEGER) AS atdc_to_rejection_wk,
       CAST(k12.wk_n - k4.wk_n AS INTEGER) AS atdc_to_returned_wk,
       CAST(k15.wk_n - k11.wk_n AS INTEGER) AS beingreturn_to_dcreturned_wk,
       CAST(k10.wk_n - k11.wk_n AS INTEGER) AS beingreturn_to_returned_wk,
       CAST(k4.wk_n - k6.wk_n AS INTEGER) AS creation_to_atdc_wk,
       CAST(k13.wk_n - k6.wk_n AS INTEGER) AS creation_to_canceled_wk,
       CAST(k0.wk_n - k6.wk_n AS INTEGER) AS creation_to_confirmed_wk,
       CAST(k15.wk_n - k6.wk_n AS INTEGER) AS creation_to_dcreturned_wk,
       CAST(k8.wk_n - k6.wk_n AS INTEGER) AS creation_to_delivered_wk,
       CAST(k10.wk_n - k6.wk_n AS INTEGER) AS creation_to_rejection_wk,
       CAST(k12.wk_n - k6.wk_n AS INTEGER) AS creation_to_returned_wk,
       CAST(k17.wk_n - k14.wk_n AS INTEGER) AS dccancled_to_dcreturntoseller_wk,
       CAST(k17.wk_n - k18.wk_n AS INTEGER) AS dcrejected_to_dcreturntoseller_wk,
       CAST(k17.wk_n - k15.wk_n AS INTEGER) AS dcreturned_to_dcreturntoseller_wk,
       CAST(k3.wk_n - k2.wk_n AS INTEGER) AS inprogress_to_readytoship_wk,
       CAST(k8.wk_n - k2.wk_n AS INTEGER) AS inprogress_to_delivered_wk,
       CAST(k4.wk_n - k3.wk_n AS INTEGER) AS readytoship_to_atdc_wk,
       CAST(k8.wk_n - k3.wk_n AS INTEGER) AS readytoship_to_delivered_wk,
       CAST(k18.wk_n - k10.wk_n AS INTEGER) AS rejected_to_dcrejected_wk,
       CAST(k15.wk_n - k12.wk_n AS INTEGER) AS returned_to_dcreturned_wk,
       CAST(k1.wk_n - k4.wk_n AS INTEGER) AS atdc_to_today_wk,
       CAST(k17.wk_n - k11.wk_n AS INTEGER) AS beingreturned_to_returntoseller_wk,
       CAST(k2.wk_n - k0.wk_n AS INTEGER) AS confirmed_to_inprogess_wk,
       CAST(k1.wk_n - k0.wk_n AS INTEGER) AS confirmed_to_today_wk,
       CAST(k1.wk_n - k6.wk_n AS INTEGER) AS creation_to_today_wk,
       e.product_key AS product_key,
       CASE WHEN e.mobile_order = 1 THEN 'App' ELSE 'Website' END AS mobile_order,
       s.store_name AS store_name,
       e.owner_name AS owner_name,
       CAST(date_trunc('second', now()) AS TIMESTAMP) AS last_refresh_time,
       e.deposit AS deposit,
       CAST(k0.hol_n - k6.hol_n AS INTEGER) AS creation_to_confirmed,
       CAST(k9.hol_n - k3.hol_n AS INTEGER) AS rts_to_shipped,
       CAST(k8.hol_n - k9.hol_n AS INTEGER) AS shipped_to_deliver,
       CAST(k8.hol_n - k6.hol_n AS INTEGER) AS creation_to_deliver,
       CAST(k10.hol_n - k6.hol_n AS INTEGER) AS creation_to_reject,
       CAST(k12.hol_n - k11.hol_n AS INTEGER) AS beingreturned_to_returned,
       CAST(k13.hol_n - k6.hol_n AS INTEGER) AS creation_to_cancel,
       CAST(k13.hol_n - k0.hol_n AS INTEGER) AS confirmed_to_cancel,
       e.last_status_reason AS last_status_reason,
       e.last_status_sub_reason AS last_status_sub_reason,
       e.last_can_status_reason AS last_can_status_reason,
       e.last_can_status_sub_reason AS last_can_status_sub_reason,
       e.last_rej_status_reason AS last_rej_status_reason,
       e.last_rej_status_sub_reason AS last_rej_status_sub_reason,
       e.last_return_status_reason AS last_return_status_reason,
       e.last_return_status_sub_reason AS last_return_status_sub_reason,
       e.address_region AS address_region,
       e.address_city AS address_city,
       CAST(CAST(k1.wk_n - k3.wk_n AS INTEGER) AS DOUBLE) AS rts_to_today_wk,
       p.commercial_material AS commercial_material,
       e.shipping_value AS shipping_value,
       e.item_value AS item_value,
       e.is_shipping_inclusive AS is_shipping_inclusive,
       e.parent_item_key AS parent_item_key,
       e.item_created_at_ts AS creation_time,
       e.last_status_time AS last_status_time,
       e.last_status_agent AS last_status_agent,
       e.last_del_status_time AS last_deliver_time,
       e.last_del_status_agent AS last_deliver_agent,
       e.last_can_status_time AS last_cancel_time,
       e.last_can_status_agent AS last_cancel_agent,
       e.last_rej_status_time AS last_reject_time,
       e.last_rej_status_agent AS last_reject_agent,
       e.last_return_status_time AS last_return_status_time,
       e.last_return_status_agent AS last_return_status_agent,
       e.last_confirm_status_time AS last_confirm_status_time,
       e.last_confirm_status_agent AS last_confirm_status_agent,
       e.last_ready_to_ship_time AS last_ready_to_ship_time,
       e.last_ready_to_ship_agent AS last_ready_to_ship_agent,
       e.last_being_returned_time AS last_being_returned_time,
       e.last_being_returned_agent AS last_being_returned_agent,
       e.first_at_dc_time AS first_at_dc_time,
       e.first_at_dc_agent AS first_at_dc_agent,
       e.last_shipped_time AS last_shipped_time,
       e.last_shipped_agent AS last_shipped_agent,
       e.last_inprogress_time AS last_inprogress_time,
       e.last_inprogress_agent AS last_inprogress_agent,
       e.item_created_at_dt AS creation_date_dt,
       e.cod_fees AS cod_fees,
       e.first_del_status_dt AS first_deliver_date,
       e.first_del_status_time AS first_deliver_time,
       e.first_del_status_agent AS first_deliver_agent
FROM extract e
LEFT JOIN retail_app_order_items i ON i.item_key = e.sales_item_key
LEFT JOIN retail_app_employees m ON m.client_key = i.client_key
LEFT JOIN retail_app_stores s ON s.store_key = m.store_key
LEFT JOIN product p ON p.product_key = e.product_key
LEFT JOIN comm_sub_old o ON o.id = e.sales_item_key
LEFT JOIN comm_sub c ON c.sku = e.sku
    AND e.item_created_at_dt BETWEEN c.sub_start_date AND c.sub_end_date
LEFT JOIN cal k0 ON k0.d = e.last_confirm_status_dt
LEFT JOIN cal k1 ON k1.d = DATE '2023-06-01'
LEFT JOIN cal k2 ON k2.d = e.last_inprogress_dt
LEFT JOIN cal k3 ON k3.d = e.last_ready_to_ship_dt
LEFT JOIN cal k4 ON k4.d = e.first_at_dc_dt
LEFT JOIN cal k5 ON k5.d = e.last_at_dc_dt
LEFT JOIN cal k6 ON k6.d = e.item_created_at_dt
LEFT JOIN cal k7 ON k7.d = e.last_placed_dt
LEFT JOIN cal k8 ON k8.d = e.last_del_status_dt
LEFT JOIN cal k9 ON k9.d = e.last_shipped_dt
LEFT JOIN cal k10 ON k10.d = e.last_rej_status_dt
LEFT JOIN cal k11 ON k11.d = e.last_being_returned_dt
LEFT JOIN cal k12 ON k12.d = e.last_return_status_dt
LEFT JOIN cal k13 ON k13.d = e.last_can_status_dt
LEFT JOIN cal k14 ON k14.d = e.last_dc_canceled_dt
LEFT JOIN cal k15 ON k15.d = e.last_dc_returned_dt
LEFT JOIN cal k16 ON k16.d = e.last_dc_scheduled_dt
LEFT JOIN cal k17 ON k17.d = e.last_dc_returned_to_seller_dt
LEFT JOIN cal k18 ON k18.d = e.last_dc_rejected_dt
