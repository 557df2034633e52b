WITH account AS (
    SELECT name, poi,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT)
    FROM accounts
)
SELECT name, pow(COLUMNS(* EXCLUDE (name)), 2) AS "\0_squared"
FROM (
    SELECT name, salary, deferral_payments, bonus, expenses, loan_advances, other, director_fees,
           deferred_income, long_term_incentive,
           exercised_stock_options, restricted_stock, restricted_stock_deferred,
           shared_receipt_with_poi, from_this_person_to_poi, from_poi_to_this_person
    FROM account
)
