WITH account AS (
    SELECT name, poi,
           coalesce(TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT), 0)
    FROM accounts WHERE name <> 'TOTAL'
),
checked AS (
    SELECT name, 'payments' AS check_name, total_payments AS reported,
           salary + deferral_payments + bonus + expenses + loan_advances + other + director_fees
               + deferred_income + long_term_incentive AS computed
    FROM account
    UNION ALL
    SELECT name, 'stock', total_stock_value,
           exercised_stock_options + restricted_stock + restricted_stock_deferred
    FROM account
)
SELECT *,
       name IN (SELECT name FROM account_fixes WHERE fix_kind IN ('replace', 'remove')) AS has_fix
FROM checked WHERE reported <> computed
