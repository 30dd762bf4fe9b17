-- Lead times in days without weekends (Friday, Saturday), by counting calendar days.
WITH extract AS (
    SELECT * FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt >= DATE '2023-01-01'
),
holiday_dates AS (
    SELECT DISTINCT holiday_date AS d FROM public_holidays
    WHERE holiday_date IS NOT NULL
),
calendar_days AS (
    SELECT CAST(t.d AS DATE) AS d
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
cal AS (
    -- Running counts of calendar days: non-weekend days, and days that are
    -- neither weekend nor holiday. Working days in (a, b] = n(b) - n(a).
    SELECT c.d,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS wk_n,
           SUM(CASE WHEN isodow(c.d) NOT IN (5, 6) AND h.d IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY c.d) AS hol_n
    FROM calendar_days c LEFT JOIN holiday_dates h ON h.d = c.d
)
SELECT e.sales_item_key,
       CAST(c1.wk_n - c0.wk_n AS INTEGER) AS atdc_to_dccanceled_wk,
       CAST(c2.wk_n - c0.wk_n AS INTEGER) AS atdc_to_dcreturned_wk,
       CAST(c3.wk_n - c0.wk_n AS INTEGER) AS atdc_to_dcscheduled_wk,
       CAST(c4.wk_n - c0.wk_n AS INTEGER) AS atdc_to_delivered_wk,
       CAST(c5.wk_n - c0.wk_n AS INTEGER) AS atdc_to_rejection_wk,
       CAST(c6.wk_n - c0.wk_n AS INTEGER) AS atdc_to_returned_wk,
       CAST(c2.wk_n - c7.wk_n AS INTEGER) AS beingreturn_to_dcreturned_wk,
       CAST(c5.wk_n - c7.wk_n AS INTEGER) AS beingreturn_to_returned_wk,
       CAST(c0.wk_n - c8.wk_n AS INTEGER) AS creation_to_atdc_wk,
       CAST(c9.wk_n - c8.wk_n AS INTEGER) AS creation_to_canceled_wk,
       CAST(c10.wk_n - c8.wk_n AS INTEGER) AS creation_to_confirmed_wk,
       CAST(c2.wk_n - c8.wk_n AS INTEGER) AS creation_to_dcreturned_wk,
       CAST(c4.wk_n - c8.wk_n AS INTEGER) AS creation_to_delivered_wk,
       CAST(c5.wk_n - c8.wk_n AS INTEGER) AS creation_to_rejection_wk,
       CAST(c6.wk_n - c8.wk_n AS INTEGER) AS creation_to_returned_wk,
       CAST(c11.wk_n - c1.wk_n AS INTEGER) AS dccancled_to_dcreturntoseller_wk,
       CAST(c11.wk_n - c12.wk_n AS INTEGER) AS dcrejected_to_dcreturntoseller_wk,
       CAST(c11.wk_n - c2.wk_n AS INTEGER) AS dcreturned_to_dcreturntoseller_wk,
       CAST(c14.wk_n - c13.wk_n AS INTEGER) AS inprogress_to_readytoship_wk,
       CAST(c4.wk_n - c13.wk_n AS INTEGER) AS inprogress_to_delivered_wk,
       CAST(c0.wk_n - c14.wk_n AS INTEGER) AS readytoship_to_atdc_wk,
       CAST(c4.wk_n - c14.wk_n AS INTEGER) AS readytoship_to_delivered_wk,
       CAST(c12.wk_n - c5.wk_n AS INTEGER) AS rejected_to_dcrejected_wk,
       CAST(c2.wk_n - c6.wk_n AS INTEGER) AS returned_to_dcreturned_wk,
       CAST(c11.wk_n - c7.wk_n AS INTEGER) AS beingreturned_to_returntoseller_wk,
       CAST(c13.wk_n - c10.wk_n AS INTEGER) AS confirmed_to_inprogess_wk
FROM extract e
LEFT JOIN cal c0 ON c0.d = e.first_at_dc_dt
LEFT JOIN cal c1 ON c1.d = e.last_dc_canceled_dt
LEFT JOIN cal c2 ON c2.d = e.last_dc_returned_dt
LEFT JOIN cal c3 ON c3.d = e.last_dc_scheduled_dt
LEFT JOIN cal c4 ON c4.d = e.last_del_status_dt
LEFT JOIN cal c5 ON c5.d = e.last_rej_status_dt
LEFT JOIN cal c6 ON c6.d = e.last_return_status_dt
LEFT JOIN cal c7 ON c7.d = e.last_being_returned_dt
LEFT JOIN cal c8 ON c8.d = e.item_created_at_dt
LEFT JOIN cal c9 ON c9.d = e.last_can_status_dt
LEFT JOIN cal c10 ON c10.d = e.last_confirm_status_dt
LEFT JOIN cal c11 ON c11.d = e.last_dc_returned_to_seller_dt
LEFT JOIN cal c12 ON c12.d = e.last_dc_rejected_dt
LEFT JOIN cal c13 ON c13.d = e.last_inprogress_dt
LEFT JOIN cal c14 ON c14.d = e.last_ready_to_ship_dt
