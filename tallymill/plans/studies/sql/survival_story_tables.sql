WITH known AS (
    SELECT *, if(survived = 1, 'Survived', 'Not survived') AS status,
           if(isfinite(age) AND age >= 0, floor(least(age, 60) / 5) * 5, NULL)::INTEGER AS band
    FROM passengers WHERE survived IN (0, 1)
),
counted AS (
    SELECT chart, coalesce(nullif(value, ''), 'N/A') AS category, along, status, count(*) AS n
    FROM (
        SELECT status, unnest(['outcome', 'gender', 'age_class', 'pclass']) AS chart,
               unnest([
                   'all', sex, if(band = 60, '60+', band || '-' || (band + 4)), pclass::VARCHAR
               ]) AS value,
               unnest([0, 0, band, pclass]) AS along
        FROM known
    )
    GROUP BY ALL
),
sized AS (SELECT *, sum(n) OVER (PARTITION BY chart, category) AS total FROM counted)
SELECT chart, category, status, n AS passengers, n / total AS share,
       printf('%.2f%%', (20000 * n + total) // (2 * total) / 100) AS label,
       (dense_rank() OVER (PARTITION BY chart ORDER BY category = 'N/A', along, category))::INTEGER
           AS ordinal
FROM sized
