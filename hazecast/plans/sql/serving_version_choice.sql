WITH entries AS (
    SELECT city_id, entry_id, pinned_version,
           CASE WHEN regexp_full_match(version_text, '[0-9]{1,9}') THEN version_text::INTEGER ELSE 0 END AS model_version,
           list_has_any([lower(approval)] || coalesce([lower(tag.tag_value) FOR tag IN model_tags IF tag.tag_name = 'stage'], []),
                        ['approved', 'production', 'prod']) AS approved,
           CASE WHEN pinned_version IS NOT NULL THEN 'pinned' WHEN approved THEN 'approved' ELSE 'latest' END AS choice
    FROM model_versions LEFT JOIN cities USING (city_id)
),
chosen AS (
    SELECT * FROM entries
    WHERE pinned_version IS NULL OR pinned_version = model_version
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY choice, model_version DESC, entry_id DESC) = 1
)
SELECT city_id, coalesce(choice, 'none') AS choice, entry_id, model_version
FROM (SELECT city_id FROM cities UNION SELECT city_id FROM model_versions) LEFT JOIN chosen USING (city_id)
