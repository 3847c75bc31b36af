-- Each feature among the failures and among the rest.
-- uses: numeric_features, case_values
WITH compared AS (
    SELECT feature, count(bad) AS failed_count, avg(bad) AS failed_mean, stddev_samp(bad) AS failed_sd,
        count(good) AS other_count, avg(good) AS other_mean, stddev_samp(good) AS other_sd,
        sqrt((var_samp(bad) + var_samp(good)) / 2) AS spread
    FROM numeric_features
    LEFT JOIN (SELECT feature, if(failed = 1, value, NULL) AS bad, if(failed = 0, value, NULL) AS good FROM case_values)
        USING (feature)
    GROUP BY feature
)
SELECT * EXCLUDE (spread), if(spread >= 1e-9, (failed_mean - other_mean) / spread, NULL) AS std_difference FROM compared
