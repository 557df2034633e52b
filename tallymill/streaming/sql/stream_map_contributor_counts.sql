WITH edit AS (
    SELECT DISTINCT kind,
           TRY_CAST(regexp_extract(COLUMNS(['id', 'version', 'uid']), '^-?[0-9]{1,18}$') AS BIGINT)
    FROM map_elements WHERE kind IN ('node', 'way')
)
SELECT uid, count(*) FILTER (kind = 'node') AS nodes, count(*) FILTER (kind = 'way') AS ways,
       count(*) AS num
FROM edit WHERE COLUMNS(*) IS NOT NULL GROUP BY uid
