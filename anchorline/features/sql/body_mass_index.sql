-- Kilograms per square metre.
-- uses: weight_at_anchor, nearest_height
SELECT *, 1e4 * weight / nullif(height * height, 0) AS bmi FROM weight_at_anchor NATURAL JOIN nearest_height
