SELECT *,
    CASE WHEN json_type(props, '$.event_title') = 'VARCHAR'
        THEN json_extract_string(props, '$.event_title') ELSE '' END AS props_event_title,
    CASE WHEN json_type(props, '$.element_id') = 'VARCHAR'
        THEN json_extract_string(props, '$.element_id') ELSE '' END AS props_element_id,
    coalesce(CASE WHEN json_type(props, '$.x') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(props, '$.x') AS INTEGER) END, 0) AS props_x,
    coalesce(CASE WHEN json_type(props, '$.y') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(props, '$.y') AS INTEGER) END, 0) AS props_y
FROM (
    SELECT *, CASE WHEN json_valid(props_json) THEN props_json ELSE 'null' END AS props
    FROM prepared
)
