WITH wine AS (
    SELECT sample_id,
           if(
               isfinite(COLUMNS(* EXCLUDE (sample_id, quality))),
               COLUMNS(* EXCLUDE (sample_id, quality)), NULL
           ),
           quality
    FROM wine_samples
)
SELECT column_name, count(x) AS n, count(*) - count(x) AS missing, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM wine UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (sample_id))))
GROUP BY column_name
