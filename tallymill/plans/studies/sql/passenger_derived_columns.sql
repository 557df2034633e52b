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
           left(cabin, 1) AS deck,
           CASE survived WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS survivor,
           CASE WHEN age <= 0 THEN NULL WHEN age <= 16 THEN 'Children'
                WHEN age <= 40 THEN 'Adults' WHEN age <= 90 THEN 'Seniors' END AS age_group
    FROM cleaned
)
SELECT passenger_id, person, company, survivor, deck, age_group FROM passenger
