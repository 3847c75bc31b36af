-- The outcomes by admission and stay.
-- uses: anchor_outcomes
SELECT * EXCLUDE (subject_id, t) FROM anchor_outcomes
