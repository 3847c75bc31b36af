-- Trials without a time count too.
-- uses: stored_trials
SELECT stay_id, sum(success)::BIGINT AS sbt_success_times, count(*) - sbt_success_times AS sbt_failure_times
FROM stored_trials GROUP BY stay_id
