WITH per_key AS (
    SELECT kind, t.k, count(*) AS n FROM (SELECT kind, unnest(tags) AS t FROM map_elements)
    WHERE t.k IS NOT NULL GROUP BY ALL
)
SELECT kind,
       CASE WHEN regexp_full_match(k, '[a-z_]*') THEN 'lower'
            WHEN regexp_full_match(k, '[a-z_]*:[a-z_]*') THEN 'lower_colon'
            WHEN regexp_matches(k, '[ \t\r\n=+/&<>;''"?%#$@,.]') THEN 'problemchars'
            ELSE 'other' END AS key_class,
       sum(n)::BIGINT AS tags, count(*) AS distinct_keys,
       first(k ORDER BY n DESC, k) AS commonest_key
FROM per_key GROUP BY ALL
