SELECT name, if(poi, 'True', 'False') AS poi,
       coalesce(nullif(regexp_extract(
           COLUMNS(* EXCLUDE (name, poi, email_address)), '^-?[0-9]{1,18}$'
       ), ''), 'NaN'),
       coalesce(nullif(email_address, ''), 'NaN') AS email_address
FROM accounts
