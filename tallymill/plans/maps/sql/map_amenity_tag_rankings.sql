WITH tag AS (
    SELECT id, regexp_replace(t.k, '^[^:]*:', '') AS key, t.v AS value
    FROM (
        SELECT TRY_CAST(regexp_extract(id, '^-?[0-9]{1,18}$') AS BIGINT) AS id, unnest(tags) AS t
        FROM map_elements WHERE kind = 'node'
    )
    WHERE id IS NOT NULL AND t.v IS NOT NULL
),
marked AS (
    SELECT DISTINCT id, value AS amenity FROM tag
    WHERE value IN (SELECT value FROM tag WHERE key = 'amenity')
),
counted AS (
    SELECT amenity, key, value, count(*) AS num FROM tag JOIN marked USING (id)
    WHERE key IN ('religion', 'cuisine', 'name') GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY amenity, key ORDER BY num DESC, value))::INTEGER AS place
FROM counted QUALIFY place <= 20
