WITH RECURSIVE $atm_deliveries,
nodes AS (
    SELECT partition_no, offset_no, '' AS path, inner_text::JSON AS node
    FROM messages
    WHERE json_type(inner_text) = 'OBJECT'
    UNION ALL
    SELECT partition_no, offset_no,
        nodes.path || if(json_type(node) = 'ARRAY', '[' || child.key || ']', '.' || child.key),
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
),
leaves AS (
    SELECT *, json_type(node) AS kind
    FROM nodes
    WHERE path <> '' AND (kind NOT IN ('ARRAY', 'OBJECT') OR node::VARCHAR IN ('[]', '{}'))
)
SELECT
    partition_no,
    offset_no,
    path[2:] AS path,
    if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', replace(lower(kind), 'varchar', 'string'))
        AS json_type,
    CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN node ->> '$' END AS text_value,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN node::DOUBLE END AS number_value
FROM leaves
