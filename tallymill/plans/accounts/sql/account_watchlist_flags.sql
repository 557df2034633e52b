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
SELECT * FROM flagged
