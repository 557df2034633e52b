WITH classified AS (
    SELECT field, poi,
           CASE WHEN coalesce(raw, '') = '' THEN 'blank'
                WHEN raw = 'NaN' THEN 'marked'
                WHEN field = 'email_address' THEN 'present'
                WHEN regexp_full_match(raw, '-?[0-9]{1,18}') THEN 'present'
                ELSE 'garbled' END AS state
    FROM accounts UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE (name, poi))))
)
SELECT field, count(*) FILTER (state = 'present') AS present,
       count(*) FILTER (state = 'marked') AS marked, count(*) FILTER (state = 'blank') AS blank,
       count(*) FILTER (state = 'garbled') AS garbled,
       count(*) FILTER (state <> 'present') AS missing,
       count(*) FILTER (state <> 'present' AND poi) AS missing_poi,
       count(*) AS records, count(*) FILTER (poi) AS poi_records
FROM classified GROUP BY field
