SELECT name, poi,
       nullif(regexp_extract(
           COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
       ), '')::BIGINT,
       nullif(nullif(email_address, ''), 'NaN') AS email_address
FROM accounts
