WITH counted AS (
    SELECT uid::BIGINT AS uid, count(*) FILTER (kind = 'node') AS nodes,
           count(*) FILTER (kind = 'way') AS ways, count(*) AS num,
           last(user_name ORDER BY element_no) FILTER (user_name IS NOT NULL) AS user_name
    FROM map_elements WHERE kind IN ('node', 'way') AND regexp_full_match(uid, '-?[0-9]{1,18}')
    GROUP BY 1
)
SELECT uid, nodes, ways, num, num / sum(num) OVER () AS share,
       row_number() OVER (ORDER BY num DESC, uid) AS place, user_name
FROM counted
