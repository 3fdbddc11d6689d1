-- uses: scored_items, items_by_hour=by_hour(scored_items)
SELECT * FROM items_by_hour
WHERE endpoint = 'history'
  AND measured_at BETWEEN TIMESTAMPTZ '2025-01-31 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY city_id, event_time ORDER BY measured_at DESC, response_id DESC, item_no DESC) = 1
