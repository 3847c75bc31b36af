-- The patient's ventilator readings in the four hours before each anchor.
-- uses: anchors
SELECT a.* EXCLUDE (t), w.* FROM anchors a, LATERAL (
    SELECT avg(plateau_pressure) AS plateau_pressure,
        avg(tidal_volume_observed) FILTER (tidal_volume_observed BETWEEN 100 AND 1000) AS tidal_volume,
        avg(COLUMNS(['peep', 'psv_level', 'mean_airway_pressure', 'mip']))
    FROM ventilator_setting v WHERE v.subject_id = a.subject_id AND charttime >= t - INTERVAL 4 HOUR AND charttime < t
) w
