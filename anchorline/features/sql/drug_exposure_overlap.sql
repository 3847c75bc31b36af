-- Both flags, and the hours covered: each clipped episode adds what reaches beyond the ones that began before it.
-- uses: anchor_drugs
WITH reached AS (
    SELECT *, max(endtime) FILTER (starttime < endtime) OVER (
        PARTITION BY subject_id, hadm_id, stay_id, drug ORDER BY starttime ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING
    ) AS reach
    FROM anchor_drugs WHERE by_endpoint OR by_overlap
)
SELECT subject_id, hadm_id, stay_id, drug, max(by_endpoint)::INT AS endpoint_use, max(by_overlap)::INT AS overlap_use,
    sum(if(starttime < endtime, greatest(epoch_us(least(endtime, t) - greatest(starttime, opening, reach)), 0),
        0)) / 36e8 AS covered_hours
FROM reached GROUP BY ALL
