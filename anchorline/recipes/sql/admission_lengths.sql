-- Days to four decimals.
SELECT hadm_id, round(epoch_us(dischtime - admittime) / 8640000) / 1e4 AS days_to_discharge,
    round(epoch_us(deathtime - admittime) / 8640000) / 1e4 AS days_to_death
FROM admissions
