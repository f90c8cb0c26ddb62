WITH features(place, feature) AS (
    VALUES (1, 'g01eleia'), (2, 'g01eleib'), (3, 'g01eleic'), (4, 'g01elevab'), (5, 'g01elef'),
        (6, 'g01eles')
), finite AS (
    SELECT id, feature, value::DOUBLE AS value
    FROM (UNPIVOT ml_readings ON COLUMNS('^g01') INTO NAME feature VALUE value)
    WHERE isfinite(value)
), figures AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        covar_samp(a.value, b.value) AS covariance,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM finite a JOIN finite b USING (id)
    GROUP BY 1, 2
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n, covariance, correlation
FROM features a JOIN features b ON a.place < b.place
LEFT JOIN figures ON feature_a = a.feature AND feature_b = b.feature
