WITH account AS (
    SELECT name, poi,
           coalesce(TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT), 0)
    FROM accounts
),
kept AS (
    SELECT 'keep_all' AS zero_rule, * FROM account
    UNION ALL SELECT 'drop_all_zero', * FROM account WHERE poi OR salary <> 0 OR bonus <> 0
    UNION ALL SELECT 'drop_any_zero', * FROM account WHERE poi AND salary <> 0 AND bonus <> 0
)
SELECT zero_rule, name, row_number() OVER (PARTITION BY zero_rule ORDER BY name) - 1 AS row_no,
       poi::DOUBLE AS label, salary::DOUBLE AS salary, bonus::DOUBLE AS bonus
FROM kept
