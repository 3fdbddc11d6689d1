-- uses: score_repair_job
SELECT city_id, count(*) AS row_count, count(score_changed) AS rows_written,
       count(*) FILTER (score_changed) AS corrected_score_rows, count(*) FILTER (primary_changed) AS corrected_primary_rows
FROM stored_features LEFT JOIN score_repair_job USING (city_id, event_time)
GROUP BY city_id
