-- The same rows as a full rebuild.
-- uses: feature_matrix
SELECT * FROM feature_matrix
