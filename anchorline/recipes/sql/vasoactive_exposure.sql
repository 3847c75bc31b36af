-- uses: infusion_exposure
SELECT subject_id, hadm_id, stay_id, vaso_use FROM infusion_exposure
