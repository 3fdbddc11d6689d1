-- uses: predictions, labelled_predictions=labelled(predictions)
SELECT * FROM labelled_predictions QUALIFY created_at = max(created_at) OVER (PARTITION BY city_id)
