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
           CASE WHEN age <= 0 THEN NULL WHEN age <= 16 THEN 'Children'
                WHEN age <= 40 THEN 'Adults' WHEN age <= 90 THEN 'Seniors' END AS age_group
    FROM cleaned
),
population AS (
    SELECT 'all' AS population, * FROM passenger
    UNION ALL
    SELECT 'complete', * FROM passenger
    WHERE passenger_id IN (SELECT passenger_id FROM cleaned WHERE COLUMNS(*) IS NOT NULL)
),
member AS (
    SELECT population, survived,
           unnest([
               'total', 'pclass', 'pclass_person', 'age_group', 'age_group_pclass'
           ]) AS breakdown,
           unnest([
               'all', pclass::VARCHAR, pclass || '/' || person, age_group,
               age_group || '/' || pclass
           ]) AS group_label
    FROM population WHERE survived IN (0, 1)
)
SELECT population, breakdown, group_label, count(*) AS passengers,
       sum(survived)::BIGINT AS survivors, avg(survived) AS survival_rate
FROM member WHERE group_label IS NOT NULL GROUP BY ALL
