SELECT *, CASE WHEN regexp_full_match(item ->> '$.dt', '[0-9]{1,10}') THEN to_timestamp((item ->> '$.dt')::BIGINT) END
              AS event_time
FROM (
    SELECT response_id, city_id, endpoint, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
    FROM (SELECT *, json_extract(body, '$.list[*]') AS items FROM $rows WHERE json_type(body, '$.list') = 'ARRAY')
)
