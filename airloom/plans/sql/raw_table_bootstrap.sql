-- Columns of the raw-history table in declared order.
SELECT * FROM (VALUES
    (1, 'id', 'bigint', FALSE),
    (2, 'air_quality_id', 'string', FALSE),
    (3, 'created_at', 'timestamp_ntz', TRUE),
    (4, 'request', 'string', TRUE),
    (5, 'response', 'string', TRUE),
    (6, 'status_code', 'int', TRUE),
    (7, 'update_at', 'timestamp_ntz', TRUE),
    (8, 'url', 'string', TRUE),
    (9, 'valid_from_dttm', 'timestamp_ntz', TRUE),
    (10, 'valid_to_dttm', 'timestamp_ntz', FALSE)
) AS t(position, column_name, data_type, nullable)
