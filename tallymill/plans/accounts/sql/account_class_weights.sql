WITH sized AS (
    SELECT name, poi, count(*) OVER (PARTITION BY poi) AS class_size, count(*) OVER () AS n
    FROM accounts WHERE name <> 'TOTAL'
)
SELECT name, poi, class_size, if(class_size = n, 1, 2 * (n - class_size) / n) AS weight FROM sized
