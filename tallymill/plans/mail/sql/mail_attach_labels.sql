SELECT doc_id, if(a.author IN (0, 1), a.author, NULL) AS author,
       CASE WHEN t.doc_id IS NULL THEN 'no_text'
            WHEN a.author IN (0, 1) THEN 'labelled' ELSE 'unlabelled' END AS status,
       length(body)::INTEGER AS characters
FROM mail_texts AS t FULL JOIN mail_authors AS a USING (doc_id)
