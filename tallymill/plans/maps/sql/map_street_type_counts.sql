SELECT regexp_extract(t.v, '[\pL\pN_][^ \t\r\n]*$') AS street_type,
       count(*) AS tags, count(DISTINCT t.v) AS streets, min(t.v) AS example
FROM (SELECT unnest(tags) AS t FROM map_elements WHERE kind IN ('node', 'way'))
WHERE t.k = 'addr:street' AND t.v IS NOT NULL
GROUP BY ALL
