WITH ranged AS (
    SELECT age, min(age) OVER () AS youngest, max(age) OVER () AS oldest
    FROM passengers WHERE isfinite(age)
),
binned AS (
    SELECT if(youngest = oldest, youngest - 0.5, youngest) AS lo,
           if(youngest = oldest, oldest + 0.5, oldest) AS hi,
           least(floor(round((age - lo) * 70 / (hi - lo), 9)), 69) AS bin, age
    FROM ranged
),
frame AS (SELECT lo, hi, unnest(range(70))::INTEGER AS bin FROM binned GROUP BY lo, hi)
SELECT frame.bin, lo + frame.bin * (hi - lo) / 70 AS bin_start,
       lo + (frame.bin + 1) * (hi - lo) / 70 AS bin_end, count(age) AS passengers
FROM frame LEFT JOIN binned USING (lo, hi, bin) GROUP BY ALL
