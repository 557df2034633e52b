WITH tag AS (
    SELECT element_no, kind, t.k, t.v FROM (SELECT *, unnest(tags) AS t FROM map_elements)
),
per_value AS (
    SELECT element_no, v, bool_or(k = 'name') AS plain, bool_or(k = 'name:en') AS english
    FROM tag WHERE k IN ('name', 'name:en') GROUP BY ALL
),
finding AS (
    SELECT 'name_pairs' AS audit,
           CASE WHEN NOT bool_or(english) THEN 'name_only'
                WHEN NOT bool_or(plain) THEN 'english_only'
                WHEN bool_or(plain AND english AND v IS NOT NULL) THEN 'equal'
                ELSE 'different' END AS item
    FROM per_value GROUP BY element_no
    UNION ALL
    SELECT 'language_keys', k FROM tag
    WHERE kind IN ('node', 'relation') AND contains(k, 'name:') AND NOT contains(k, 'name:en')
    UNION ALL
    SELECT 'postcodes', v FROM tag
    WHERE kind IN ('node', 'way') AND k = 'addr:postcode' AND v IS NOT NULL
)
SELECT audit, item, count(*) AS num FROM finding GROUP BY ALL
