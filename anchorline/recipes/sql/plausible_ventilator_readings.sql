-- Both limits are plausible.
SELECT subject_id, charttime, plateau_pressure,
    if(tidal_volume_observed BETWEEN 100 AND 1000, tidal_volume_observed, NULL) AS tidal_volume,
    peep, psv_level, mean_airway_pressure, mip
FROM ventilator_setting
