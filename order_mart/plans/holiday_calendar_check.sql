-- Per holiday date: listings, distinct trimmed names, unnamed listings, weekend flag.
SELECT holiday_date,
       COUNT(*) AS listings,
       COUNT(DISTINCT lower(nullif(trim(holiday_name), ''))) AS names,
       COUNT(*) FILTER (WHERE holiday_name IS NULL OR trim(holiday_name) = '') AS unnamed,
       isodow(holiday_date) IN (5, 6) AS on_weekend
FROM public_holidays
WHERE holiday_date IS NOT NULL
GROUP BY holiday_date
