-- uses: kept_readings, feed=lagged(kept_readings)
-- uses: feed_weather, feed_matched=matched(feed), feed_local=localized(feed_matched), feed_rows=feature_row(feed_local)
SELECT * FROM feed_rows
