-- Hours to four decimals.
SELECT stay_id, intime, outtime, round(epoch_us(outtime - intime) / 360000) / 1e4 AS hours_in_unit FROM icustays
