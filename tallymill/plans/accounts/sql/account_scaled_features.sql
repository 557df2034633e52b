WITH account AS (
    SELECT name, poi,
           coalesce(TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT), 0)
    FROM accounts WHERE name <> 'TOTAL'
)
SELECT name, feature,
       coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS minmax,
       coalesce((x - avg(x) OVER w) / nullif(stddev_pop(x) OVER w, 0), 0) AS standard
FROM (UNPIVOT account ON COLUMNS(* EXCLUDE (name, poi)) INTO NAME feature VALUE x)
WINDOW w AS (PARTITION BY feature)
