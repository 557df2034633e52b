WITH wine AS (
    SELECT sample_id,
           if(
               isfinite(COLUMNS(* EXCLUDE (sample_id, quality))),
               COLUMNS(* EXCLUDE (sample_id, quality)), NULL
           ),
           quality
    FROM wine_samples
)
SELECT CASE WHEN quality = 4 THEN '(3,4]' WHEN quality IN (5, 6) THEN '(4,6]'
            WHEN quality IN (7, 8, 9) THEN '(6,9]' ELSE 'NA' END AS quality_group,
       count(*) AS n, avg(alcohol) AS mean_alcohol, avg(ph) AS mean_ph,
       avg(fixed_acidity) AS mean_fixed_acidity, avg(volatile_acidity) AS mean_volatile_acidity,
       avg(density) AS mean_density
FROM wine GROUP BY ALL
