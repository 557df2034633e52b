WITH account AS (
    SELECT name, poi,
           coalesce(TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT), 0)
    FROM accounts
),
point (plot, name, poi, x, y) AS (
    SELECT 'totals', name, poi, total_payments, total_stock_value FROM account
    UNION ALL
    SELECT 'messages', name, poi, from_poi_to_this_person, from_this_person_to_poi FROM account
    UNION ALL
    SELECT 'pay', name, poi, salary, bonus FROM account
)
SELECT *, x IN (min(x) OVER w, max(x) OVER w) OR y IN (min(y) OVER w, max(y) OVER w) AS is_extreme
FROM point WHERE poi OR x <> 0 OR y <> 0
WINDOW w AS (PARTITION BY plot)
