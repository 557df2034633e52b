WITH element AS (SELECT * FROM map_elements WHERE kind IN ('node', 'way')),
tag AS (SELECT element_no, generate_subscripts(tags, 1) - 1 AS i, unnest(tags) AS t FROM element),
cell (element_no, field, list_index, expected, bad_value) AS (
    SELECT element_no, 'id', -1, 'integer', id FROM element
    UNION ALL SELECT element_no, 'uid', -1, 'integer', uid FROM element
    UNION ALL SELECT element_no, 'version', -1, 'integer', version FROM element
    UNION ALL SELECT element_no, 'user_name', -1, 'text', user_name FROM element
    UNION ALL SELECT element_no, 'changeset', -1, 'text', changeset FROM element
    UNION ALL SELECT element_no, 'edited_at', -1, 'text', edited_at FROM element
    UNION ALL SELECT element_no, 'lat', -1, 'decimal', lat FROM element WHERE kind = 'node'
    UNION ALL SELECT element_no, 'lon', -1, 'decimal', lon FROM element WHERE kind = 'node'
    UNION ALL SELECT element_no, 'tags.k', i, 'text', t.k FROM tag
    UNION ALL
    SELECT element_no, 'tags.v', i, if(t.k = 'addr:postcode', 'postcode', 'text'), t.v FROM tag
    UNION ALL
    SELECT element_no, 'nd_refs', generate_subscripts(nd_refs, 1) - 1, 'integer', unnest(nd_refs)
    FROM element WHERE kind = 'way'
)
SELECT element_no, field, list_index::INTEGER AS list_index,
       CASE WHEN bad_value IS NULL THEN 'missing'
            WHEN expected = 'integer'
                AND NOT regexp_full_match(bad_value, '-?[0-9]{1,18}') THEN 'not_integer'
            WHEN expected = 'decimal'
                AND NOT regexp_full_match(bad_value, '-?[0-9]{1,18}([.][0-9]+)?') THEN 'not_decimal'
            WHEN expected = 'postcode' AND bad_value = '' THEN 'empty_postcode' END AS "error",
       bad_value
FROM cell WHERE "error" IS NOT NULL
