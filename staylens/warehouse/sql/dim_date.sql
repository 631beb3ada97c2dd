WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date_id FROM {clean_calendar}
)
SELECT date_id, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter, month(date_id)::INT AS month,
       monthname(date_id) AS month_name, week(date_id)::INT AS week, day(date_id)::INT AS day_of_month,
       dayname(date_id) AS day_name, isodow(date_id) >= 6 AS is_weekend,
       date_id IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM days
