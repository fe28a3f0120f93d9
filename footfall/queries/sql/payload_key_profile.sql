SELECT event_type, prop_key, kind AS json_type, count(*) AS events,
    count(*) / any_value(total) AS share
FROM (
    SELECT event_type, prop_key,
        CASE json_type(props, '/' || replace(replace(prop_key, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
        END AS kind
    FROM (
        SELECT event_type, props, unnest(list_distinct(json_keys(props))) AS prop_key
        FROM prepared_props WHERE json_type(props) = 'OBJECT'
    )
    UNION ALL
    SELECT event_type, '', 'not_object' FROM prepared_props WHERE json_type(props) <> 'OBJECT'
)
JOIN (SELECT event_type, count(*) AS total FROM prepared GROUP BY event_type) USING (event_type)
GROUP BY event_type, prop_key, kind
