WITH counted AS (
    SELECT chart, coalesce(nullif(value, ''), 'N/A') AS category, survived, count(*) AS passengers
    FROM (
        SELECT survived, unnest(['sex', 'pclass']) AS chart, unnest([sex, pclass::VARCHAR]) AS value
        FROM passengers WHERE survived IN (0, 1)
    )
    GROUP BY ALL
)
SELECT *, passengers / sum(passengers) OVER (PARTITION BY chart, category) AS share FROM counted
