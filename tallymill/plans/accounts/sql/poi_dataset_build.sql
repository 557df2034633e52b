WITH winner AS (
    SELECT * EXCLUDE (issued_at, fix_kind) FROM account_fixes WHERE fix_kind = 'replace'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY issued_at DESC, fix_id DESC) = 1
),
struck AS (SELECT DISTINCT name FROM account_fixes WHERE fix_kind = 'remove'),
merged AS (
    SELECT * FROM (
        SELECT * FROM accounts ANTI JOIN winner USING (name) UNION ALL BY NAME SELECT * FROM winner
    )
    ANTI JOIN struck USING (name)
),
person AS (
    SELECT name, poi,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, fix_id, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT),
           nullif(nullif(email_address, ''), 'NaN') AS email_address
    FROM merged WHERE name <> 'TOTAL'
)
SELECT *, coalesce(from_poi_to_this_person / nullif(to_messages, 0), 0) AS fraction_from_poi,
       coalesce(from_this_person_to_poi / nullif(from_messages, 0), 0) AS fraction_to_poi
FROM person
