WITH account AS (
    SELECT name, poi,
           coalesce(TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT), 0)
    FROM accounts WHERE name <> 'TOTAL'
),
cell AS (UNPIVOT (SELECT * REPLACE (poi::BIGINT AS poi) FROM account)
         ON COLUMNS(* EXCLUDE (name)) INTO NAME field VALUE value)
SELECT name, field,
       list_position([
           'poi', 'salary', 'deferral_payments', 'bonus', 'expenses', 'loan_advances', 'other',
           'director_fees', 'deferred_income', 'long_term_incentive', 'exercised_stock_options',
           'restricted_stock', 'restricted_stock_deferred', 'total_payments', 'total_stock_value',
           'from_messages', 'to_messages', 'from_poi_to_this_person', 'from_this_person_to_poi',
           'shared_receipt_with_poi'
       ], field) - 1 AS ordinal,
       value::DOUBLE AS value
FROM cell QUALIFY bool_or(field <> 'poi' AND value <> 0) OVER (PARTITION BY name)
