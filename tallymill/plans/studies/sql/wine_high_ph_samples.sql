WITH wine AS (
    SELECT sample_id,
           if(
               isfinite(COLUMNS(* EXCLUDE (sample_id, quality))),
               COLUMNS(* EXCLUDE (sample_id, quality)), NULL
           ),
           quality
    FROM wine_samples
)
SELECT * FROM wine WHERE ph > 4
