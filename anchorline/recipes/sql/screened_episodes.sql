-- No episode is dropped.
SELECT *, ((starttime < endtime AND ventilation_status IS NOT NULL) IS NOT TRUE)::INT AS excluded
FROM ventilation_durations
