WITH tag AS (
    SELECT element_no, kind, id, (i - 1)::INTEGER AS tag_index, t.k, t.v
    FROM (SELECT *, generate_subscripts(tags, 1) AS i, unnest(tags) AS t FROM map_elements)
)
SELECT element_no, tag_index, k, v FROM tag
WHERE k = 'name:en' OR k = 'name' AND NOT EXISTS (
    SELECT 1 FROM tag AS english
    WHERE english.element_no = tag.element_no AND english.k = 'name:en' AND english.v = tag.v
)
