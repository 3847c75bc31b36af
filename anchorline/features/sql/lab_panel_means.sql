-- The measures that only one panel reports.
-- uses: chemistry, coagulation, blood_count, liver_enzymes, cardiac_marker
SELECT * EXCLUDE (bicarbonate, chloride, calcium, potassium, glucose, hematocrit, hemoglobin)
FROM chemistry NATURAL JOIN coagulation NATURAL JOIN blood_count NATURAL JOIN liver_enzymes NATURAL JOIN cardiac_marker
