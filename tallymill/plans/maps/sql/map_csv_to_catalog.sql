WITH element AS (
    SELECT kind, tags, nd_refs,
           TRY_CAST(regexp_extract(id, '^-?[0-9]{1,18}$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(uid, '^-?[0-9]{1,18}$') AS BIGINT) AS uid,
           TRY_CAST(regexp_extract(version, '^-?[0-9]{1,18}$') AS BIGINT) AS version,
           TRY_CAST(regexp_extract(lat, '^-?[0-9]{1,18}([.][0-9]+)?$') AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(lon, '^-?[0-9]{1,18}([.][0-9]+)?$') AS DOUBLE) AS lon
    FROM map_elements WHERE kind IN ('node', 'way')
),
loaded (table_name, id, other_nulls) AS (
    SELECT 'nodes', id, 4 - list_count([lat, lon, uid, version]) FROM element WHERE kind = 'node'
    UNION ALL
    SELECT 'ways', id, 2 - list_count([uid, version]) FROM element WHERE kind = 'way'
    UNION ALL
    SELECT kind || 's_tags', id, 0 FROM (SELECT kind, id, unnest(tags) AS t FROM element)
    WHERE (t.k = 'addr:postcode' AND t.v LIKE '2%') IS NOT TRUE
    UNION ALL
    SELECT 'ways_nodes', id, if(regexp_full_match(r, '-?[0-9]{1,18}'), 0, 1)
    FROM (SELECT id, unnest(nd_refs) AS r FROM element WHERE kind = 'way')
)
SELECT table_name, count(other_nulls) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id,
       (coalesce(sum(other_nulls), 0) + row_count - count(id))::BIGINT AS null_numbers
FROM (SELECT unnest(['nodes', 'nodes_tags', 'ways', 'ways_tags', 'ways_nodes']) AS table_name)
LEFT JOIN loaded USING (table_name)
GROUP BY table_name
