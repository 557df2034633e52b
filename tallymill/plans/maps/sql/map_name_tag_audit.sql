WITH tag AS (
    SELECT element_no, kind, id, (i - 1)::INTEGER AS tag_index, t.k, t.v
    FROM (SELECT *, generate_subscripts(tags, 1) AS i, unnest(tags) AS t FROM map_elements)
)
SELECT element_no, tag_index, kind, id, k, v,
       CASE k WHEN 'name' THEN 'plain' WHEN 'name:en' THEN 'english'
              ELSE 'other_language' END AS name_class
FROM tag
WHERE k IN ('name', 'name:en')
   OR kind IN ('node', 'relation') AND contains(k, 'name:') AND NOT contains(k, 'name:en')
