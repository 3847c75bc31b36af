-- The window ends at the trial.
-- uses: stored_trials
SELECT *, charttime - INTERVAL 4 HOUR AS starttime, charttime AS endtime FROM stored_trials
