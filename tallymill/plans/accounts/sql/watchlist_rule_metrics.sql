WITH cleaned AS (
    SELECT name, poi,
           translate(
               trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS address
    FROM (
        SELECT name, poi, email_address AS address FROM accounts
        UNION ALL SELECT NULL, NULL, address FROM watchlist
    )
),
watched AS (SELECT address FROM cleaned WHERE name IS NULL AND address NOT IN ('', 'nan')),
flagged AS (
    SELECT name, poi, (address IN (FROM watched)) IS TRUE AS on_watchlist
    FROM cleaned WHERE name IS NOT NULL
)
SELECT count(*) FILTER (on_watchlist AND poi) AS tp,
       count(*) FILTER (on_watchlist AND NOT poi) AS fp,
       count(*) FILTER (NOT on_watchlist AND poi) AS fn,
       count(*) FILTER (NOT on_watchlist AND NOT poi) AS tn,
       (tp + tn) / nullif(count(*), 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       5 * tp / nullif(5 * tp + 4 * fn + fp, 0) AS f2
FROM flagged WHERE name <> 'TOTAL'
