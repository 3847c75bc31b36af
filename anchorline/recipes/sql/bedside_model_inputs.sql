-- Eight columns of the matrix, with one row per anchor.
-- uses: anchors, baseline_attributes, bedside_vitals, ventilator_means, respiratory_indices, ventilation_hours
SELECT a.* RENAME (t AS extubate_time), age, sapsii, gcs, resp_rate, spo2, rsb, peep, vent_duration
FROM anchors a NATURAL JOIN baseline_attributes NATURAL JOIN bedside_vitals NATURAL JOIN ventilator_means
NATURAL JOIN respiratory_indices NATURAL JOIN ventilation_hours
