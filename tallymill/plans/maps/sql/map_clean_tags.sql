WITH tag AS (
    SELECT element_no, kind, id, (i - 1)::INTEGER AS tag_index, t.k, t.v
    FROM (SELECT *, generate_subscripts(tags, 1) AS i, unnest(tags) AS t FROM map_elements)
),
spelt (kind, k, long_key) AS (
    VALUES ('node', 'name:en', 'name:english'), ('node', 'name:hi', 'name:hindi'),
           ('node', 'name:de', 'name:German'), ('node', 'name:ja', 'name:japanese'),
           ('node', 'name:ko', 'name:korean'), ('node', 'name:ru', 'name:Russian'),
           ('node', 'name:kn', 'name:kannada')
),
repeated AS (SELECT element_no, 'name' AS k, v FROM tag WHERE k = 'name:en'),
kept AS (
    SELECT *, coalesce(long_key, k) AS full_key, k = 'addr:postcode' AND v = '10089' AS mistyped
    FROM tag ANTI JOIN repeated USING (element_no, k, v) LEFT JOIN spelt USING (kind, k)
    WHERE kind IN ('node', 'way') AND (k = 'addr:postcode' AND v LIKE '2%') IS NOT TRUE
)
SELECT element_no, tag_index, kind, id,
       if(contains(full_key, ':'), split_part(full_key, ':', 1), 'regular') AS type,
       regexp_replace(full_key, '^[^:]*:', '') AS key,
       if(mistyped, '110089', v) AS value,
       if(mistyped, 'postcode', if(long_key IS NULL, 'none', 'language')) AS correction
FROM kept
