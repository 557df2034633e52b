WITH cell AS (
    SELECT unnest([
               'PassengerId', 'Survived', 'Pclass', 'Name', 'Sex',
               'Age', 'SibSp', 'Parch', 'Cabin', 'Embarked'
           ]) AS column_name,
           unnest(range(1, 11))::INTEGER AS ordinal,
           nullif(unnest([
               passenger_id::VARCHAR, survived::VARCHAR, pclass::VARCHAR, full_name, sex,
               if(isfinite(age), age::VARCHAR, ''), sibsp::VARCHAR, parch::VARCHAR, cabin, embarked
           ]), '') AS field
    FROM passengers
)
SELECT column_name, ordinal, count(field) AS present, count(*) - count(field) AS missing,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+([.][0-9]+)?(e[-+][0-9]+)?'))
                THEN 'decimal'
            ELSE 'text' END AS type_class
FROM cell GROUP BY column_name, ordinal
