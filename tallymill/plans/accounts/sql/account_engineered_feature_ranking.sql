WITH account AS (
    SELECT name, poi,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT)
    FROM accounts WHERE name <> 'TOTAL'
),
totalled AS (
    SELECT *, total_payments + total_stock_value AS total_compensation,
           nullif(total_compensation, 0) AS divisor,
           shared_receipt_with_poi + from_this_person_to_poi + from_poi_to_this_person
               AS total_poi_interaction
    FROM account
),
cell AS (
    SELECT *, NOT regexp_matches(feature, '^total_|_messages$|_poi') AS is_component
    FROM totalled UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (name, poi, divisor))))
),
candidate AS (
    SELECT poi, feature, x::DOUBLE AS x FROM cell
    UNION ALL
    SELECT poi, feature || '_total_compensation_ratio', x / divisor FROM cell WHERE is_component
    UNION ALL
    SELECT poi, feature || '_squared', pow(x, 2) FROM cell WHERE is_component
),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall,
           avg(x) OVER (PARTITION BY feature, poi) AS own
    FROM (SELECT poi, feature, coalesce(x, 0) AS x FROM candidate)
),
scored AS (
    SELECT feature,
           CASE WHEN min(x) < max(x) AND count(DISTINCT poi) = 2 AND count(*) > 2
                THEN sum((own - overall) ** 2) / sum((x - own) ** 2) * (count(*) - 2) END AS f_score
    FROM centred GROUP BY feature
)
SELECT *, place <= 10 AS selected
FROM (SELECT *, (row_number() OVER (ORDER BY f_score DESC, feature))::INTEGER AS place FROM scored)
