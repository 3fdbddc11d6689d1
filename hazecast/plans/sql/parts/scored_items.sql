-- uses: pollution_payload_flatten, subscored_items=subscored(pollution_payload_flatten)
-- uses: all_scored_items=scored(subscored_items)
SELECT * FROM all_scored_items
