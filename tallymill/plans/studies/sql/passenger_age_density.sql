WITH cleaned AS (
    SELECT * REPLACE (
        if(isfinite(age), age, NULL) AS age, nullif(full_name, '') AS full_name,
        nullif(sex, '') AS sex, nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
    )
    FROM passengers
),
passenger AS (
    SELECT *,
           if(age < 16, 'child', sex) AS person
    FROM cleaned
),
member AS (
    SELECT variable, value, age AS own_age,
           stddev_samp(age) OVER w * pow(count(*) OVER w, -0.2) AS bandwidth
    FROM (
        SELECT age, unnest(['sex', 'person', 'pclass']) AS variable,
               unnest([sex, person, pclass::VARCHAR]) AS value
        FROM passenger WHERE age IS NOT NULL
    )
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY variable, value)
    QUALIFY min(age) OVER w < max(age) OVER w
),
curve AS (
    SELECT variable, value, point, age, bandwidth,
           avg(exp(-0.5 * ((age - own_age) / bandwidth) ** 2) / bandwidth / sqrt(2 * pi()))
               AS density
    FROM (
        SELECT *, point / 99 * (SELECT max(age) FROM passenger) AS age
        FROM (SELECT *, unnest(range(100))::INTEGER AS point FROM member)
    )
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curve
