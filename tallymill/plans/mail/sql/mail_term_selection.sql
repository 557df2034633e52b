WITH mail AS (SELECT * FROM mail_texts JOIN mail_authors USING (doc_id) WHERE author IN (0, 1)),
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
),
sums AS (
    SELECT term, df, sum(weight * (1 - author)) AS s0, sum(weight * author) AS s1,
           sum(weight * weight) AS squares,
           (SELECT nullif(count(*), 0) FROM mail WHERE author = 0) AS n0,
           (SELECT nullif(count(*), 0) FROM mail WHERE author = 1) AS n1
    FROM weighted JOIN mail USING (doc_id) GROUP BY term, df
),
scored AS (
    SELECT term, df,
           (s0 / n0 - s1 / n1) ** 2 * n0 * n1 / (n0 + n1) * nullif(n0 + n1 - 2, 0)
               / (squares - s0 * s0 / n0 - s1 * s1 / n1) AS f_score
    FROM sums
)
SELECT *, row_number() OVER (ORDER BY printf('%.7e', f_score)::DOUBLE DESC, term) AS place
FROM scored QUALIFY place <= count(*) OVER () // 10
