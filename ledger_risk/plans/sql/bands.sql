-- The ten score bands with their first and last score.
SELECT band::INT AS band, if(band = 1, 0, 100 * band - 99) AS first_score, 100 * band AS last_score,
       first_score || '-' || last_score AS score_range
FROM range(1, 11) numbers(band)
