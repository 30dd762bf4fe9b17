-- Every date of the holiday years with flags and running working-day numbers.
WITH holiday_dates AS (
    SELECT DISTINCT holiday_date AS d FROM public_holidays WHERE holiday_date IS NOT NULL
),
span AS (
    SELECT make_date(year(MIN(d)), 1, 1) AS first_day, make_date(year(MAX(d)), 12, 31) AS last_day
    FROM holiday_dates
),
days AS (
    SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS cal_date
    FROM span
)
SELECT d.cal_date,
       dayname(d.cal_date) AS weekday,
       isodow(d.cal_date) IN (5, 6) AS is_weekend,
       h.d IS NOT NULL AS is_holiday,
       CAST(SUM(CASE WHEN isodow(d.cal_date) NOT IN (5, 6) THEN 1 ELSE 0 END)
            OVER (ORDER BY d.cal_date) AS INTEGER) AS wk_number,
       CAST(SUM(CASE WHEN isodow(d.cal_date) NOT IN (5, 6) AND h.d IS NULL THEN 1 ELSE 0 END)
            OVER (ORDER BY d.cal_date) AS INTEGER) AS hol_number
FROM days d LEFT JOIN holiday_dates h ON h.d = d.cal_date
