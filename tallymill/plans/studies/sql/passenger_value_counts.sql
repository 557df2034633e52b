WITH cleaned AS (
    SELECT * REPLACE (
        if(isfinite(age), age, NULL) AS age, nullif(full_name, '') AS full_name,
        nullif(sex, '') AS sex, nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
    )
    FROM passengers
),
passenger AS (
    SELECT *,
           if(age < 16, 'child', sex) AS person,
           CASE WHEN sibsp::BIGINT + parch > 0 THEN 'With Family'
                WHEN sibsp::BIGINT + parch = 0 THEN 'Alone' END AS company,
           left(cabin, 1) AS deck
    FROM cleaned
)
SELECT variable, value, count(*) AS passengers,
       (row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value))::INTEGER AS ordinal
FROM (UNPIVOT passenger ON sex, person, company INTO NAME variable VALUE value)
GROUP BY variable, value
UNION ALL
SELECT 'deck', deck, count(passenger_id), strpos('ABCDEFG', deck)::INTEGER
FROM (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS deck) LEFT JOIN passenger USING (deck)
GROUP BY deck
