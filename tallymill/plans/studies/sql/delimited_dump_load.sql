SELECT 'passengers' AS source, row_number() OVER (ORDER BY passenger_id) AS record_no,
       passenger_id AS id, full_name AS content,
       list_sum([survived IS NULL, pclass IS NULL, full_name IS NULL, sex IS NULL,
                 NOT coalesce(isfinite(age), false), sibsp IS NULL, parch IS NULL, cabin IS NULL,
                 embarked IS NULL]::INTEGER[])::INTEGER AS null_fields
FROM passengers
UNION ALL
SELECT 'mail_texts', row_number() OVER (ORDER BY doc_id), doc_id, body, (body IS NULL)::INTEGER
FROM mail_texts
