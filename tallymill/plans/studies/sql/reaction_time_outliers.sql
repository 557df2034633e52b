WITH timing AS (
    SELECT * FROM (UNPIVOT reaction_times ON congruent, incongruent INTO NAME condition VALUE x)
    WHERE isfinite(x)
),
box AS (
    SELECT condition, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM timing GROUP BY condition
),
whisker AS (
    SELECT condition, low, high, min(x) AS least, max(x) AS greatest
    FROM timing JOIN box USING (condition) WHERE x BETWEEN low AND high GROUP BY ALL
)
SELECT condition, session_id, x AS seconds, if(x < low, 'low', 'high') AS side,
       if(x < low, low, high) AS fence, if(x < low, least, greatest) AS whisker
FROM timing JOIN whisker USING (condition) WHERE x NOT BETWEEN low AND high
