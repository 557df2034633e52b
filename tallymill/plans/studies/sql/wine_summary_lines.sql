WITH point (y_column, x_column, quality_group, x, y) AS (
    SELECT 'alcohol', 'quality', 'all', quality::DOUBLE, alcohol FROM wine_samples
    UNION ALL
    SELECT 'density', 'quality', 'all', quality, density FROM wine_samples
    UNION ALL
    SELECT 'volatile_acidity', 'quality', 'all', quality, volatile_acidity FROM wine_samples
    UNION ALL
    SELECT 'fixed_acidity', 'ph', 'all', ph, fixed_acidity FROM wine_samples
    UNION ALL
    SELECT 'density', 'alcohol',
           CASE WHEN quality = 4 THEN '(3,4]' WHEN quality IN (5, 6) THEN '(4,6]'
                WHEN quality IN (7, 8, 9) THEN '(6,9]' ELSE 'NA' END,
           alcohol, density
    FROM wine_samples
)
SELECT y_column, x_column, quality_group, x, count(*) AS n, avg(y) AS mean, median(y) AS median,
       quantile_cont(y, 0.9) AS q90
FROM point WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
