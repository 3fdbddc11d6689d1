WITH best AS (
    SELECT entry_id, starts_with(line.candidate, 'baseline_') AS is_baseline, line.candidate, line.rmse
    FROM model_versions, unnest(candidate_metrics) WITH ORDINALITY AS listed(line, place)
    WHERE line.candidate IS NOT NULL AND isfinite(line.rmse)
    QUALIFY row_number() OVER (PARTITION BY entry_id, is_baseline ORDER BY line.rmse, place) = 1
)
SELECT entry.entry_id, city_id, fitted.candidate AS best_candidate, fitted.rmse AS best_rmse,
       naive.candidate AS best_baseline, naive.rmse AS baseline_rmse, fitted.rmse < naive.rmse AS beats_baseline
FROM model_versions AS entry
LEFT JOIN best AS fitted ON fitted.entry_id = entry.entry_id AND NOT fitted.is_baseline
LEFT JOIN best AS naive ON naive.entry_id = entry.entry_id AND naive.is_baseline
