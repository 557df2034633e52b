WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
), sites(action, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(name, host_shape, path_shape) AS (
    SELECT '*^' || word || '^*', '(^|[^a-z0-9])' || word || '($|[^a-z0-9])', '%'
    FROM unnest(['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'porn', 'xxx', 'warez'])
         AS words(word)
    UNION ALL
    VALUES ('*/wp-admin/', '', '/wp-admin/%'), ('*/wp-login.php', '', '/wp-login.php%'),
           ('*/cart|', '', '/cart'), ('*/*.exe|', '', '/%.exe'), ('*/*.zip|', '', '/%.zip'),
           ('*/*.jpg|', '', '/%.jpg')
), judged AS (
    SELECT *,
           (SELECT {'rule': site || prefix, 'action': action} FROM sites
            WHERE (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
            ORDER BY length(site || prefix) DESC LIMIT 1) AS by_site,
           (SELECT name FROM patterns
            WHERE regexp_matches(host, host_shape) AND path LIKE path_shape
            ORDER BY length(name) DESC, name DESC LIMIT 1) AS by_pattern
    FROM parts
)
SELECT page_id, host, path, by_site.rule AS rule,
       coalesce(by_site.action, if(by_pattern IS NULL, 'allow', 'block')) AS verdict,
       if(by_site IS NULL, by_pattern, NULL) AS pattern
FROM judged
