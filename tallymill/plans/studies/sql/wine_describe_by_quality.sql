WITH reading AS (
    SELECT column_name, quality, x, count(*) OVER w AS n, avg(x) OVER w AS mean,
           median(x) OVER w AS median, row_number() OVER (w ORDER BY x) AS place
    FROM (
        UNPIVOT wine_samples ON ph, alcohol, density, volatile_acidity INTO NAME column_name VALUE x
    )
    WHERE isfinite(x) AND quality IS NOT NULL
    WINDOW w AS (PARTITION BY column_name, quality)
)
SELECT column_name, quality, n, mean, stddev_samp(x) AS sd, median,
       avg(x) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean,
       1.4826 * median(abs(x - median)) AS mad,
       min(x) AS minimum, max(x) AS maximum, maximum - minimum AS value_range,
       if(value_range > 0, avg((x - mean) ** 3) / sd ** 3, NULL) AS skew,
       if(value_range > 0, avg((x - mean) ** 4) / sd ** 4 - 3, NULL) AS kurtosis,
       sd / sqrt(n) AS se
FROM reading GROUP BY column_name, quality, n, mean, median
