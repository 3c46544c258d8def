-- after notifications
, placed AS (
  SELECT e.*, rtrim(lower(json_extract_string(m."Message", '$.Records[' || e.record_index || '].s3.object.sequencer')), '0') AS sequencer
  FROM events e JOIN messages m ON e.post_id = m.post_id
  WHERE e.error IS NULL AND bucket IS NOT NULL AND object_key IS NOT NULL
    AND ("eventName" LIKE 'ObjectCreated:%' OR "eventName" LIKE 'ObjectRemoved:%')
)
SELECT bucket, object_key, size, "eventName", post_id
FROM placed
QUALIFY row_number() OVER (PARTITION BY bucket, object_key
                           ORDER BY sequencer DESC NULLS LAST, post_id DESC, record_index DESC) = 1
  AND "eventName" LIKE 'ObjectCreated:%'
