WITH counted AS (
    SELECT kind, regexp_replace(t.k, '^[^:]*:', '') AS key, t.v AS value, count(*) AS num
    FROM (SELECT kind, unnest(tags) AS t FROM map_elements WHERE kind IN ('node', 'way'))
    WHERE t.k IS NOT NULL AND t.v IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY kind, key ORDER BY num DESC, value))::INTEGER AS place
FROM counted QUALIFY place <= 10
