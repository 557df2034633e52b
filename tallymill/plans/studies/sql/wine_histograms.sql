WITH reading AS (
    SELECT *, column_name IN (
               'fixed_acidity', 'volatile_acidity', 'sulphates', 'total_sulfur_dioxide', 'chlorides'
           ) AS skewed
    FROM (UNPIVOT wine_samples ON COLUMNS(* EXCLUDE (sample_id)) INTO NAME column_name VALUE x)
    WHERE isfinite(x)
),
scaled AS (
    SELECT column_name, 'plain' AS scale, x AS t FROM reading
    WHERE skewed OR column_name IN ('alcohol', 'ph', 'density', 'citric_acid')
    UNION ALL
    SELECT column_name, 'log10', log10(x) FROM reading WHERE skewed AND x > 0
    UNION ALL
    SELECT column_name, 'sqrt', sqrt(x) FROM reading
    WHERE column_name IN ('residual_sugar', 'citric_acid') AND x >= 0
),
layout AS (
    SELECT column_name, scale,
           CASE WHEN column_name = 'alcohol' THEN 50 WHEN column_name = 'ph' THEN 100
                WHEN column_name IN ('density', 'fixed_acidity') THEN 70 ELSE 80 END AS bins,
           coalesce(nullif((max(t) - min(t)) / (bins - 1), 0), 0.1) AS width
    FROM scaled GROUP BY column_name, scale
),
counted AS (
    SELECT column_name, scale, width, ceil(round(t / width, 9) - 0.5)::BIGINT AS bin, count(*) AS n
    FROM scaled JOIN layout USING (column_name, scale) GROUP BY ALL
),
frame AS (
    SELECT column_name, scale, width, unnest(generate_series(min(bin), max(bin))) AS bin
    FROM counted GROUP BY column_name, scale, width
)
SELECT column_name, scale, bin, bin * width AS center, width, coalesce(n, 0) AS samples
FROM frame LEFT JOIN counted USING (column_name, scale, width, bin)
