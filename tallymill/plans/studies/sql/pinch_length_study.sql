WITH trial AS (
    SELECT chopstick_length,
           if(isfinite(food_pinching_efficiency), food_pinching_efficiency, NULL) AS efficiency
    FROM pinch_trials
)
SELECT chopstick_length, count(efficiency) AS trials, avg(efficiency) AS mean_efficiency,
       (SELECT avg(efficiency) FROM trial) AS overall_mean,
       count(efficiency) > 0
           AND row_number() OVER (ORDER BY avg(efficiency) DESC, chopstick_length) = 1 AS is_best
FROM trial WHERE chopstick_length IS NOT NULL GROUP BY chopstick_length
