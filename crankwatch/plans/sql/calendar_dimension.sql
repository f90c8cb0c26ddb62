SELECT
    (d - DATE '1970-01-01')::INT AS date_id,
    dayname(d) AS date_name,
    day(d)::INT AS day,
    (SELECT string_agg(DISTINCT name, ';' ORDER BY name) FROM holidays WHERE holiday_date = d)
        AS holiday,
    week(d)::INT AS week,
    month(d)::INT AS month,
    CASE
        WHEN month(d) IN (3, 4, 5) THEN 'spring'
        WHEN month(d) IN (6, 7, 8) THEN 'summer'
        WHEN month(d) IN (9, 10, 11) THEN 'autumn'
        ELSE 'winter'
    END AS season,
    quarter(d)::INT AS quarter,
    CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS hal_year,
    year(d)::INT AS year
FROM (SELECT DATE '2020-04-01' + n::INT AS d FROM generate_series(1, 100) days(n))
