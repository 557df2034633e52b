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
classed AS (SELECT * FROM passenger WHERE pclass IN (1, 2, 3)),
cell AS (
    SELECT variable, value, pclass
    FROM (UNPIVOT classed ON sex, person INTO NAME variable VALUE value)
    UNION ALL
    SELECT 'embarked', embarked, pclass
    FROM (SELECT unnest(['C', 'Q', 'S']) AS embarked) LEFT JOIN classed USING (embarked)
)
SELECT variable, value, count(*) FILTER (pclass = 1) AS class_1,
       count(*) FILTER (pclass = 2) AS class_2, count(*) FILTER (pclass = 3) AS class_3,
       count(pclass) AS total
FROM cell GROUP BY ALL
