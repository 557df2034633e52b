WITH account AS (
    SELECT name, poi,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
           ) AS BIGINT)
    FROM accounts WHERE name <> 'TOTAL'
),
message AS (
    SELECT name, to_messages, from_messages,
           shared_receipt_with_poi AS s, from_this_person_to_poi AS t, from_poi_to_this_person AS f
    FROM account
)
SELECT name, s + t + f AS total_poi_interaction,
       s / nullif(s + t + f, 0) AS shared_receipt_with_poi_total_poi_int_ratio,
       t / nullif(s + t + f, 0) AS from_this_person_to_poi_total_poi_int_ratio,
       f / nullif(s + t + f, 0) AS from_poi_to_this_person_total_poi_int_ratio,
       t + f AS total_active_poi_interaction,
       t / nullif(t + f, 0) AS to_poi_total_active_poi_ratio,
       f / nullif(t + f, 0) AS from_poi_total_active_poi_ratio,
       t / nullif(to_messages, 0) AS to_messages_to_poi_ratio,
       f / nullif(from_messages, 0) AS from_messages_from_poi_ratio,
       s / nullif(from_messages, 0) AS shared_poi_from_messages_ratio
FROM message
