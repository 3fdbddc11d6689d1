-- uses: terms, report_rows, report_lags=lagged(report_rows), report_local=localized(report_lags)
-- uses: report_values=by_feature(report_local)
WITH prepared AS (
    SELECT city_id, data_source, feature, coalesce(value, median(value) OVER same_column, 0) AS filled,
           row_number() OVER (same_column ORDER BY event_time DESC) AS age, count(*) OVER same_column AS size
    FROM report_values
    WHERE aqi_score IS NOT NULL
    WINDOW same_column AS (PARTITION BY city_id, feature)
),
explained AS (
    SELECT *, avg(filled) FILTER (age <= 50) OVER (PARTITION BY city_id, feature) AS background
    FROM prepared
    WHERE size >= 2 AND age <= least(100, size - floor(0.8 * size))
),
importances AS (
    SELECT city_id, entry_id, feature, place, data_source, avg(abs(weight * (filled - background))) AS effect,
           count(*)::INTEGER AS explained_rows
    FROM explained JOIN terms USING (city_id, feature)
    GROUP BY ALL
)
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY round(effect, 9) DESC, place)::INTEGER AS importance_rank,
       entry_id, feature, if(effect < 1e-9, 0, effect) AS importance, data_source, explained_rows
FROM importances
QUALIFY importance_rank <= 20
