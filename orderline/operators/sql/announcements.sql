-- One row per notice and file that it announces.
WITH listed AS (
    SELECT DISTINCT notice_id, sent_at,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '/Records') AS records
    FROM drop_notices
), elements AS (
    SELECT notice_id, sent_at,
           unnest(records::JSON[]) AS element,
           generate_subscripts(records::JSON[], 1)::INTEGER AS record_no
    FROM listed
    WHERE json_type(records) = 'ARRAY'
)
SELECT notice_id, record_no, sent_at,
       json_extract_string(element, '/s3/bucket/name') AS bucket,
       replace(json_extract_string(element, '/s3/object/key'), '%3D', '=') AS object_key,
       CASE WHEN json_type(element, '/s3/object/size') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(element, '/s3/object/size') AS BIGINT)
       END AS size_bytes
FROM elements
WHERE json_type(element, '/s3/bucket/name') = 'VARCHAR'
  AND json_type(element, '/s3/object/key') = 'VARCHAR'
