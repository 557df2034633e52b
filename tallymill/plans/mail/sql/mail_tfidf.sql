WITH mail AS (SELECT * FROM mail_texts),
token AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(body), '[\pL\pN_]{2,}')) AS term FROM mail
),
counted AS (
    SELECT doc_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(*) FROM mail) AS n
    FROM token WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY doc_id, term
),
weighted AS (
    SELECT doc_id, term, term_count, df,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight
    FROM (
        SELECT *, (1 + ln(term_count)) * (1 + ln((1 + n) / (1 + df))) AS raw
        FROM counted WHERE 2 * df <= n
    )
)
SELECT * FROM weighted
