WITH account AS (
    SELECT name, poi,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT)
    FROM accounts WHERE name <> 'TOTAL'
)
SELECT name, total_payments + total_stock_value AS total_compensation,
       salary / nullif(total_compensation, 0) AS salary_total_compensation_ratio,
       deferral_payments / nullif(total_compensation, 0)
           AS deferral_payments_total_compensation_ratio,
       bonus / nullif(total_compensation, 0) AS bonus_total_compensation_ratio,
       expenses / nullif(total_compensation, 0) AS expenses_total_compensation_ratio,
       loan_advances / nullif(total_compensation, 0) AS loan_advances_total_compensation_ratio,
       other / nullif(total_compensation, 0) AS other_total_compensation_ratio,
       director_fees / nullif(total_compensation, 0) AS director_fees_total_compensation_ratio,
       deferred_income / nullif(total_compensation, 0) AS deferred_income_total_compensation_ratio,
       long_term_incentive / nullif(total_compensation, 0)
           AS long_term_incentive_total_compensation_ratio,
       exercised_stock_options / nullif(total_compensation, 0)
           AS exercised_stock_options_total_compensation_ratio,
       restricted_stock / nullif(total_compensation, 0)
           AS restricted_stock_total_compensation_ratio,
       restricted_stock_deferred / nullif(total_compensation, 0)
           AS restricted_stock_deferred_total_compensation_ratio,
       salary / nullif(total_payments, 0) AS salary_total_pay_ratio,
       deferral_payments / nullif(total_payments, 0) AS deferral_payments_total_pay_ratio,
       bonus / nullif(total_payments, 0) AS bonus_total_pay_ratio,
       expenses / nullif(total_payments, 0) AS expenses_total_pay_ratio,
       loan_advances / nullif(total_payments, 0) AS loan_advances_total_pay_ratio,
       other / nullif(total_payments, 0) AS other_total_pay_ratio,
       director_fees / nullif(total_payments, 0) AS director_fees_total_pay_ratio,
       deferred_income / nullif(total_payments, 0) AS deferred_income_total_pay_ratio,
       long_term_incentive / nullif(total_payments, 0) AS long_term_incentive_total_pay_ratio,
       exercised_stock_options / nullif(total_stock_value, 0)
           AS exercised_stock_options_total_stock_ratio,
       restricted_stock / nullif(total_stock_value, 0) AS restricted_stock_total_stock_ratio,
       restricted_stock_deferred / nullif(total_stock_value, 0)
           AS restricted_stock_deferred_total_stock_ratio
FROM account
