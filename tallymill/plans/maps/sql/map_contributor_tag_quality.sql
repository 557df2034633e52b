WITH tag AS (
    SELECT uid, t.k, t.v, count(*) OVER (PARTITION BY uid, t.k) AS uses
    FROM (
        SELECT TRY_CAST(regexp_extract(uid, '^-?[0-9]{1,18}$') AS BIGINT) AS uid, unnest(tags) AS t
        FROM map_elements WHERE kind IN ('node', 'way')
    )
    WHERE uid IS NOT NULL AND t.k IS NOT NULL
)
SELECT uid, count(*) AS tags, count(DISTINCT k) AS distinct_keys,
       first(k ORDER BY uses DESC, k) AS commonest_key,
       count(*) FILTER (regexp_matches(k, '[ \t\r\n=+/&<>;''"?%#$@,.]')) AS problem_keys,
       count(*) FILTER (
           k = 'addr:postcode' AND (v IS NULL OR v IN ('', '10089') OR v LIKE '2%')
       ) AS bad_postcodes,
       (problem_keys + bad_postcodes) / tags AS fault_rate
FROM tag GROUP BY uid
