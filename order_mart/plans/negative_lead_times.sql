-- Negative, NULL and minimum values of the 43 lead-time columns, by counting calendar days.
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
),
durations AS (
    SELECT CAST(c1.hol_n - c0.hol_n AS INTEGER) AS places_to_confirmed,
           CAST(c2.hol_n - c1.hol_n AS INTEGER) AS confirmed_to_inprogress,
           CAST(c3.hol_n - c2.hol_n AS INTEGER) AS inprogress_to_rts,
           CAST(c4.hol_n - c3.hol_n AS INTEGER) AS rts_to_delivered,
           CAST(c5.hol_n - c3.hol_n AS INTEGER) AS rts_to_atdc,
           CAST(c4.hol_n - c0.hol_n AS INTEGER) AS placed_to_delivered,
           CAST(c4.hol_n - c1.hol_n AS INTEGER) AS confirmed_to_delivered,
           CAST(c4.hol_n - c5.hol_n AS INTEGER) AS atdc_to_delivered,
           CAST(c4.hol_n - c2.hol_n AS INTEGER) AS inprogress_to_delivered,
           CAST(c1.hol_n - c6.hol_n AS INTEGER) AS creation_to_confirmed,
           CAST(c7.hol_n - c3.hol_n AS INTEGER) AS rts_to_shipped,
           CAST(c4.hol_n - c7.hol_n AS INTEGER) AS shipped_to_deliver,
           CAST(c4.hol_n - c6.hol_n AS INTEGER) AS creation_to_deliver,
           CAST(c8.hol_n - c6.hol_n AS INTEGER) AS creation_to_reject,
           CAST(c10.hol_n - c9.hol_n AS INTEGER) AS beingreturned_to_returned,
           CAST(c11.hol_n - c6.hol_n AS INTEGER) AS creation_to_cancel,
           CAST(c11.hol_n - c1.hol_n AS INTEGER) AS confirmed_to_cancel,
           CAST(c12.wk_n - c5.wk_n AS INTEGER) AS atdc_to_dccanceled_wk,
           CAST(c13.wk_n - c5.wk_n AS INTEGER) AS atdc_to_dcreturned_wk,
           CAST(c14.wk_n - c5.wk_n AS INTEGER) AS atdc_to_dcscheduled_wk,
           CAST(c4.wk_n - c5.wk_n AS INTEGER) AS atdc_to_delivered_wk,
           CAST(c8.wk_n - c5.wk_n AS INTEGER) AS atdc_to_rejection_wk,
           CAST(c10.wk_n - c5.wk_n AS INTEGER) AS atdc_to_returned_wk,
           CAST(c13.wk_n - c9.wk_n AS INTEGER) AS beingreturn_to_dcreturned_wk,
           CAST(c8.wk_n - c9.wk_n AS INTEGER) AS beingreturn_to_returned_wk,
           CAST(c5.wk_n - c6.wk_n AS INTEGER) AS creation_to_atdc_wk,
           CAST(c11.wk_n - c6.wk_n AS INTEGER) AS creation_to_canceled_wk,
           CAST(c1.wk_n - c6.wk_n AS INTEGER) AS creation_to_confirmed_wk,
           CAST(c13.wk_n - c6.wk_n AS INTEGER) AS creation_to_dcreturned_wk,
           CAST(c4.wk_n - c6.wk_n AS INTEGER) AS creation_to_delivered_wk,
           CAST(c8.wk_n - c6.wk_n AS INTEGER) AS creation_to_rejection_wk,
           CAST(c10.wk_n - c6.wk_n AS INTEGER) AS creation_to_returned_wk,
           CAST(c15.wk_n - c12.wk_n AS INTEGER) AS dccancled_to_dcreturntoseller_wk,
           CAST(c15.wk_n - c16.wk_n AS INTEGER) AS dcrejected_to_dcreturntoseller_wk,
           CAST(c15.wk_n - c13.wk_n AS INTEGER) AS dcreturned_to_dcreturntoseller_wk,
           CAST(c3.wk_n - c2.wk_n AS INTEGER) AS inprogress_to_readytoship_wk,
           CAST(c4.wk_n - c2.wk_n AS INTEGER) AS inprogress_to_delivered_wk,
           CAST(c5.wk_n - c3.wk_n AS INTEGER) AS readytoship_to_atdc_wk,
           CAST(c4.wk_n - c3.wk_n AS INTEGER) AS readytoship_to_delivered_wk,
           CAST(c16.wk_n - c8.wk_n AS INTEGER) AS rejected_to_dcrejected_wk,
           CAST(c13.wk_n - c10.wk_n AS INTEGER) AS returned_to_dcreturned_wk,
           CAST(c15.wk_n - c9.wk_n AS INTEGER) AS beingreturned_to_returntoseller_wk,
           CAST(c2.wk_n - c1.wk_n AS INTEGER) AS confirmed_to_inprogess_wk
    FROM extract e
    LEFT JOIN cal c0 ON c0.d = e.last_placed_dt
    LEFT JOIN cal c1 ON c1.d = e.last_confirm_status_dt
    LEFT JOIN cal c2 ON c2.d = e.last_inprogress_dt
    LEFT JOIN cal c3 ON c3.d = e.last_ready_to_ship_dt
    LEFT JOIN cal c4 ON c4.d = e.last_del_status_dt
    LEFT JOIN cal c5 ON c5.d = e.first_at_dc_dt
    LEFT JOIN cal c6 ON c6.d = e.item_created_at_dt
    LEFT JOIN cal c7 ON c7.d = e.last_shipped_dt
    LEFT JOIN cal c8 ON c8.d = e.last_rej_status_dt
    LEFT JOIN cal c9 ON c9.d = e.last_being_returned_dt
    LEFT JOIN cal c10 ON c10.d = e.last_return_status_dt
    LEFT JOIN cal c11 ON c11.d = e.last_can_status_dt
    LEFT JOIN cal c12 ON c12.d = e.last_dc_canceled_dt
    LEFT JOIN cal c13 ON c13.d = e.last_dc_returned_dt
    LEFT JOIN cal c14 ON c14.d = e.last_dc_scheduled_dt
    LEFT JOIN cal c15 ON c15.d = e.last_dc_returned_to_seller_dt
    LEFT JOIN cal c16 ON c16.d = e.last_dc_rejected_dt
)
SELECT 'places_to_confirmed' AS duration, COUNT(*) FILTER (WHERE places_to_confirmed < 0) AS negative_rows, COUNT(*) FILTER (WHERE places_to_confirmed IS NULL) AS null_rows, MIN(places_to_confirmed) AS min_days FROM durations
UNION ALL
SELECT 'confirmed_to_inprogress' AS duration, COUNT(*) FILTER (WHERE confirmed_to_inprogress < 0) AS negative_rows, COUNT(*) FILTER (WHERE confirmed_to_inprogress IS NULL) AS null_rows, MIN(confirmed_to_inprogress) AS min_days FROM durations
UNION ALL
SELECT 'inprogress_to_rts' AS duration, COUNT(*) FILTER (WHERE inprogress_to_rts < 0) AS negative_rows, COUNT(*) FILTER (WHERE inprogress_to_rts IS NULL) AS null_rows, MIN(inprogress_to_rts) AS min_days FROM durations
UNION ALL
SELECT 'rts_to_delivered' AS duration, COUNT(*) FILTER (WHERE rts_to_delivered < 0) AS negative_rows, COUNT(*) FILTER (WHERE rts_to_delivered IS NULL) AS null_rows, MIN(rts_to_delivered) AS min_days FROM durations
UNION ALL
SELECT 'rts_to_atdc' AS duration, COUNT(*) FILTER (WHERE rts_to_atdc < 0) AS negative_rows, COUNT(*) FILTER (WHERE rts_to_atdc IS NULL) AS null_rows, MIN(rts_to_atdc) AS min_days FROM durations
UNION ALL
SELECT 'placed_to_delivered' AS duration, COUNT(*) FILTER (WHERE placed_to_delivered < 0) AS negative_rows, COUNT(*) FILTER (WHERE placed_to_delivered IS NULL) AS null_rows, MIN(placed_to_delivered) AS min_days FROM durations
UNION ALL
SELECT 'confirmed_to_delivered' AS duration, COUNT(*) FILTER (WHERE confirmed_to_delivered < 0) AS negative_rows, COUNT(*) FILTER (WHERE confirmed_to_delivered IS NULL) AS null_rows, MIN(confirmed_to_delivered) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_delivered' AS duration, COUNT(*) FILTER (WHERE atdc_to_delivered < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_delivered IS NULL) AS null_rows, MIN(atdc_to_delivered) AS min_days FROM durations
UNION ALL
SELECT 'inprogress_to_delivered' AS duration, COUNT(*) FILTER (WHERE inprogress_to_delivered < 0) AS negative_rows, COUNT(*) FILTER (WHERE inprogress_to_delivered IS NULL) AS null_rows, MIN(inprogress_to_delivered) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_confirmed' AS duration, COUNT(*) FILTER (WHERE creation_to_confirmed < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_confirmed IS NULL) AS null_rows, MIN(creation_to_confirmed) AS min_days FROM durations
UNION ALL
SELECT 'rts_to_shipped' AS duration, COUNT(*) FILTER (WHERE rts_to_shipped < 0) AS negative_rows, COUNT(*) FILTER (WHERE rts_to_shipped IS NULL) AS null_rows, MIN(rts_to_shipped) AS min_days FROM durations
UNION ALL
SELECT 'shipped_to_deliver' AS duration, COUNT(*) FILTER (WHERE shipped_to_deliver < 0) AS negative_rows, COUNT(*) FILTER (WHERE shipped_to_deliver IS NULL) AS null_rows, MIN(shipped_to_deliver) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_deliver' AS duration, COUNT(*) FILTER (WHERE creation_to_deliver < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_deliver IS NULL) AS null_rows, MIN(creation_to_deliver) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_reject' AS duration, COUNT(*) FILTER (WHERE creation_to_reject < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_reject IS NULL) AS null_rows, MIN(creation_to_reject) AS min_days FROM durations
UNION ALL
SELECT 'beingreturned_to_returned' AS duration, COUNT(*) FILTER (WHERE beingreturned_to_returned < 0) AS negative_rows, COUNT(*) FILTER (WHERE beingreturned_to_returned IS NULL) AS null_rows, MIN(beingreturned_to_returned) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_cancel' AS duration, COUNT(*) FILTER (WHERE creation_to_cancel < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_cancel IS NULL) AS null_rows, MIN(creation_to_cancel) AS min_days FROM durations
UNION ALL
SELECT 'confirmed_to_cancel' AS duration, COUNT(*) FILTER (WHERE confirmed_to_cancel < 0) AS negative_rows, COUNT(*) FILTER (WHERE confirmed_to_cancel IS NULL) AS null_rows, MIN(confirmed_to_cancel) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_dccanceled_wk' AS duration, COUNT(*) FILTER (WHERE atdc_to_dccanceled_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_dccanceled_wk IS NULL) AS null_rows, MIN(atdc_to_dccanceled_wk) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_dcreturned_wk' AS duration, COUNT(*) FILTER (WHERE atdc_to_dcreturned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_dcreturned_wk IS NULL) AS null_rows, MIN(atdc_to_dcreturned_wk) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_dcscheduled_wk' AS duration, COUNT(*) FILTER (WHERE atdc_to_dcscheduled_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_dcscheduled_wk IS NULL) AS null_rows, MIN(atdc_to_dcscheduled_wk) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_delivered_wk' AS duration, COUNT(*) FILTER (WHERE atdc_to_delivered_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_delivered_wk IS NULL) AS null_rows, MIN(atdc_to_delivered_wk) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_rejection_wk' AS duration, COUNT(*) FILTER (WHERE atdc_to_rejection_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_rejection_wk IS NULL) AS null_rows, MIN(atdc_to_rejection_wk) AS min_days FROM durations
UNION ALL
SELECT 'atdc_to_returned_wk' AS duration, COUNT(*) FILTER (WHERE atdc_to_returned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE atdc_to_returned_wk IS NULL) AS null_rows, MIN(atdc_to_returned_wk) AS min_days FROM durations
UNION ALL
SELECT 'beingreturn_to_dcreturned_wk' AS duration, COUNT(*) FILTER (WHERE beingreturn_to_dcreturned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE beingreturn_to_dcreturned_wk IS NULL) AS null_rows, MIN(beingreturn_to_dcreturned_wk) AS min_days FROM durations
UNION ALL
SELECT 'beingreturn_to_returned_wk' AS duration, COUNT(*) FILTER (WHERE beingreturn_to_returned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE beingreturn_to_returned_wk IS NULL) AS null_rows, MIN(beingreturn_to_returned_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_atdc_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_atdc_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_atdc_wk IS NULL) AS null_rows, MIN(creation_to_atdc_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_canceled_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_canceled_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_canceled_wk IS NULL) AS null_rows, MIN(creation_to_canceled_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_confirmed_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_confirmed_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_confirmed_wk IS NULL) AS null_rows, MIN(creation_to_confirmed_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_dcreturned_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_dcreturned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_dcreturned_wk IS NULL) AS null_rows, MIN(creation_to_dcreturned_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_delivered_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_delivered_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_delivered_wk IS NULL) AS null_rows, MIN(creation_to_delivered_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_rejection_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_rejection_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_rejection_wk IS NULL) AS null_rows, MIN(creation_to_rejection_wk) AS min_days FROM durations
UNION ALL
SELECT 'creation_to_returned_wk' AS duration, COUNT(*) FILTER (WHERE creation_to_returned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE creation_to_returned_wk IS NULL) AS null_rows, MIN(creation_to_returned_wk) AS min_days FROM durations
UNION ALL
SELECT 'dccancled_to_dcreturntoseller_wk' AS duration, COUNT(*) FILTER (WHERE dccancled_to_dcreturntoseller_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE dccancled_to_dcreturntoseller_wk IS NULL) AS null_rows, MIN(dccancled_to_dcreturntoseller_wk) AS min_days FROM durations
UNION ALL
SELECT 'dcrejected_to_dcreturntoseller_wk' AS duration, COUNT(*) FILTER (WHERE dcrejected_to_dcreturntoseller_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE dcrejected_to_dcreturntoseller_wk IS NULL) AS null_rows, MIN(dcrejected_to_dcreturntoseller_wk) AS min_days FROM durations
UNION ALL
SELECT 'dcreturned_to_dcreturntoseller_wk' AS duration, COUNT(*) FILTER (WHERE dcreturned_to_dcreturntoseller_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE dcreturned_to_dcreturntoseller_wk IS NULL) AS null_rows, MIN(dcreturned_to_dcreturntoseller_wk) AS min_days FROM durations
UNION ALL
SELECT 'inprogress_to_readytoship_wk' AS duration, COUNT(*) FILTER (WHERE inprogress_to_readytoship_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE inprogress_to_readytoship_wk IS NULL) AS null_rows, MIN(inprogress_to_readytoship_wk) AS min_days FROM durations
UNION ALL
SELECT 'inprogress_to_delivered_wk' AS duration, COUNT(*) FILTER (WHERE inprogress_to_delivered_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE inprogress_to_delivered_wk IS NULL) AS null_rows, MIN(inprogress_to_delivered_wk) AS min_days FROM durations
UNION ALL
SELECT 'readytoship_to_atdc_wk' AS duration, COUNT(*) FILTER (WHERE readytoship_to_atdc_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE readytoship_to_atdc_wk IS NULL) AS null_rows, MIN(readytoship_to_atdc_wk) AS min_days FROM durations
UNION ALL
SELECT 'readytoship_to_delivered_wk' AS duration, COUNT(*) FILTER (WHERE readytoship_to_delivered_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE readytoship_to_delivered_wk IS NULL) AS null_rows, MIN(readytoship_to_delivered_wk) AS min_days FROM durations
UNION ALL
SELECT 'rejected_to_dcrejected_wk' AS duration, COUNT(*) FILTER (WHERE rejected_to_dcrejected_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE rejected_to_dcrejected_wk IS NULL) AS null_rows, MIN(rejected_to_dcrejected_wk) AS min_days FROM durations
UNION ALL
SELECT 'returned_to_dcreturned_wk' AS duration, COUNT(*) FILTER (WHERE returned_to_dcreturned_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE returned_to_dcreturned_wk IS NULL) AS null_rows, MIN(returned_to_dcreturned_wk) AS min_days FROM durations
UNION ALL
SELECT 'beingreturned_to_returntoseller_wk' AS duration, COUNT(*) FILTER (WHERE beingreturned_to_returntoseller_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE beingreturned_to_returntoseller_wk IS NULL) AS null_rows, MIN(beingreturned_to_returntoseller_wk) AS min_days FROM durations
UNION ALL
SELECT 'confirmed_to_inprogess_wk' AS duration, COUNT(*) FILTER (WHERE confirmed_to_inprogess_wk < 0) AS negative_rows, COUNT(*) FILTER (WHERE confirmed_to_inprogess_wk IS NULL) AS null_rows, MIN(confirmed_to_inprogess_wk) AS min_days FROM durations
