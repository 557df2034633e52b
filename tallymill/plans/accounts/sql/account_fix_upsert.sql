WITH winner AS (
    SELECT * EXCLUDE (issued_at, fix_kind) FROM account_fixes WHERE fix_kind = 'replace'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY issued_at DESC, fix_id DESC) = 1
),
struck AS (SELECT DISTINCT name FROM account_fixes WHERE fix_kind = 'remove'),
versions AS (SELECT * FROM accounts UNION ALL BY NAME SELECT * FROM winner),
cell AS (
    SELECT name, fix_id, feature, TRY_CAST(regexp_extract(raw, '^-?[0-9]{1,18}$') AS BIGINT) AS x
    FROM versions UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (COLUMNS(* EXCLUDE (name, fix_id, poi, email_address)))
    )
),
compared AS (
    SELECT name, count(*) FILTER (was IS DISTINCT FROM now) AS changed,
           count(*) FILTER (was IS NOT NULL AND now IS NULL) AS blanked
    FROM (
        SELECT name, max(x) FILTER (fix_id IS NULL) AS was,
               max(x) FILTER (fix_id IS NOT NULL) AS now
        FROM cell GROUP BY name, feature
    )
    GROUP BY name
),
decided AS (
    SELECT *, CASE WHEN name IN (FROM struck) THEN if(is_stored, 'removed', 'ignored')
                   WHEN fix_id IS NOT NULL THEN if(is_stored, 'replaced', 'inserted')
                   ELSE 'kept' END AS outcome
    FROM (SELECT name, true AS is_stored FROM accounts)
    FULL JOIN winner USING (name) FULL JOIN struck USING (name) LEFT JOIN compared USING (name)
)
SELECT name, outcome, if(outcome IN ('replaced', 'inserted'), fix_id, NULL) AS fix_id,
       if(outcome = 'replaced', changed, NULL)::INTEGER AS changed_features,
       if(outcome = 'replaced', blanked, NULL)::INTEGER AS blanked_features
FROM decided
