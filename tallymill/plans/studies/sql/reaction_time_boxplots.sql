WITH timing AS (
    SELECT * FROM (UNPIVOT reaction_times ON congruent, incongruent INTO NAME condition VALUE x)
    WHERE isfinite(x)
),
box AS (
    SELECT condition, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM timing GROUP BY condition
)
SELECT condition, count(*) AS n, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
FROM timing JOIN box USING (condition) GROUP BY ALL
