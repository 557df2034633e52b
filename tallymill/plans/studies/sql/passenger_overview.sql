SELECT count(*) AS passengers, count(*) FILTER (survived = 1) AS survivors,
       count(*) FILTER (survived IS DISTINCT FROM 1) AS others,
       avg(age) FILTER (isfinite(age)) AS mean_age, max(age) FILTER (isfinite(age)) AS oldest
FROM passengers
