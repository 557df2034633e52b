SELECT session_id, row_number() OVER (ORDER BY recorded_at, session_id) AS participant_id,
       CASE WHEN isfinite(congruent) AND isfinite(incongruent)
            THEN incongruent - congruent END AS difference
FROM reaction_times
