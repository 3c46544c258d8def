-- Storage events, class labels, scores and answers.
src AS (
  SELECT message_id, ce_type, body, trim(body, E' \t\n\r') AS tb FROM cloud_events
),
valid AS (
  SELECT message_id, ce_type, body, CASE WHEN json_valid(tb) THEN tb END AS jv FROM src
),
parsed AS (
  SELECT message_id, ce_type, body,
         CASE WHEN ce_type IS NOT NULL THEN jv IS NOT NULL
              ELSE coalesce(json_type(jv) = 'OBJECT'
                   AND coalesce(json_type(jv, '$.eventType'), 'NULL') <> 'NULL'
                   AND coalesce(json_type(jv, '$.data'), 'NULL') <> 'NULL', false) END AS ok,
         jv AS tb
  FROM valid
),
normalized AS (
  SELECT message_id,
         CASE WHEN ok THEN coalesce(ce_type, json_extract_string(tb, '$.eventType')) END AS event_type,
         CASE WHEN ok THEN CASE WHEN ce_type IS NOT NULL THEN json_extract(tb, '$') ELSE json_extract(tb, '$.data') END END AS p,
         CASE WHEN NOT ok THEN 'malformed' END AS error
  FROM parsed
),
flat AS (
  SELECT message_id, event_type,
         json_extract_string(p, '$.bucket.name') AS bucket,
         json_extract_string(p, '$.object.key') AS object_key,
         json_extract_string(p, '$.url') AS url,
         error
  FROM normalized
),
resolved AS (
  SELECT message_id, event_type,
         regexp_replace(CASE WHEN event_type = 'aws.s3.object.created'
                             THEN 'https://s3.amazonaws.com/' || bucket || '/' || object_key
                             ELSE url END, '^\s+|\s+$', '', 'g') AS url
  FROM flat
  WHERE error IS NULL AND event_type IN ('aws.s3.object.created', 'Microsoft.Storage.BlobCreated')
),
urls AS (
  SELECT message_id, event_type, url, CASE WHEN url IS NULL THEN 'malformed' END AS error
  FROM resolved
),
located AS (
  SELECT message_id, url,
         CASE WHEN starts_with(url, 'https://s3.amazonaws.com/')
              THEN 's3://' || substr(url, 26) ELSE url END AS location
  FROM urls WHERE error IS NULL
),
fetched AS (
  SELECT l.message_id, l.url, l.location, CAST(octet_length(o.content) AS BIGINT) AS size_bytes,
         CASE WHEN o.location IS NULL THEN 'fetch_failed' END AS error, o.content
  FROM located l LEFT JOIN stored_objects o ON l.location = o.location
),
label_rows AS (
  SELECT line_no,
         regexp_extract(line, '(n[0-9]+)\s+((?: |\S)+)', 1) AS uid,
         regexp_extract(line, '(n[0-9]+)\s+((?: |\S)+)', 2) AS label
  FROM label_lines
  WHERE NOT regexp_full_match(line, '\s*')
),
label_map AS (SELECT uid, arg_max(label, line_no) AS label FROM label_rows GROUP BY uid),
targets AS (
  SELECT line_no, CAST(trim(split_part(line, ': ', 2), E' \t\n\r') AS INTEGER) AS class_id
  FROM class_map_lines WHERE starts_with(line, '  target_class:')
),
class_map AS (
  SELECT t.class_id, arg_max(trim(substr(n.line, strpos(n.line, ': ') + 2), '" ' || chr(10)), t.line_no) AS uid
  FROM targets t JOIN class_map_lines n ON n.line_no = t.line_no + 1
  GROUP BY t.class_id
),
class_labels AS (
  SELECT c.class_id, c.uid, l.label FROM class_map c LEFT JOIN label_map l ON c.uid = l.uid
),
objects AS (
  SELECT location, content, octet_length(content) AS n, hex(content) AS h
  FROM stored_objects WHERE octet_length(content) > 0
),
scored AS (
  SELECT location, CAST(c AS INTEGER) AS class_id,
         CAST(CAST(('0x' || substr(h, 2 * ((c + 17) % n) + 1, 2))::INTEGER AS BIGINT)
              * ('0x' || substr(h, 2 * (16 % n) + 1, 2))::INTEGER / 65025.0 AS FLOAT) AS score
  FROM objects, range(1001) AS r(c)
),
ranked AS (
  SELECT location, class_id, score,
         CAST(row_number() OVER (PARTITION BY location ORDER BY score DESC, class_id DESC) AS INTEGER) AS rank
  FROM scored
  QUALIFY rank <= 5
),
labelled AS (
  SELECT r.location, r.rank, r.class_id, r.score, cl.label,
         bool_or(cl.label IS NULL) OVER (PARTITION BY r.location) AS unlabeled
  FROM ranked r LEFT JOIN class_labels cl ON r.class_id = cl.class_id
),
event_top AS (
  SELECT f.message_id, l.rank, l.class_id, l.score, l.label, l.unlabeled
  FROM fetched f JOIN labelled l ON f.location = l.location
  WHERE f.error IS NULL
),
confident AS (
  SELECT * FROM event_top WHERE NOT unlabeled AND score > CAST(0.0 AS FLOAT) AND NOT isnan(score)
),
best AS (
  SELECT message_id, arg_min(class_id, rank) AS class_id, arg_min(label, rank) AS label,
         arg_min(score, rank) AS score
  FROM confident GROUP BY message_id
),
captions AS (
  SELECT message_id, noun, article, percent,
         CASE message_id % 5
           WHEN 0 THEN printf('I see %s here, about %d%% sure.', article || noun, percent)
           WHEN 1 THEN printf('Looks like %s to me (%d%% confidence).', article || noun, percent)
           WHEN 2 THEN printf('On this picture: %s. Score: %d%%.', article || noun, percent)
           WHEN 3 THEN printf('Spotted: %s, with %d%% confidence.', article || noun, percent)
           ELSE printf('My best guess is %s, at %d%%.', article || noun, percent) END AS caption
  FROM (
    SELECT message_id, noun,
           CASE WHEN noun LIKE '%s' AND NOT (noun LIKE '%ss' OR noun LIKE '%us' OR noun LIKE '%is') THEN ''
                WHEN regexp_matches(noun, '^[aeiou]') THEN 'an ' ELSE 'a ' END AS article,
           CAST(trunc(CAST(score AS DOUBLE) * 100) AS INTEGER) AS percent
    FROM (SELECT message_id, lower(split_part(label, ', ', 1)) AS noun, score FROM best)
  )
),
outcomes AS (
  SELECT ce.message_id,
         CASE WHEN n.error IS NOT NULL OR u.error IS NOT NULL THEN 'malformed'
              WHEN u.message_id IS NULL THEN 'unsupported_type'
              WHEN f.error IS NOT NULL THEN 'fetch_failed'
              WHEN f.size_bytes = 0 OR EXISTS (SELECT 1 FROM event_top et WHERE et.message_id = ce.message_id AND et.unlabeled) THEN 'inference_failed'
              WHEN b.message_id IS NULL THEN 'no_confident_prediction'
              ELSE 'ok' END AS outcome
  FROM cloud_events ce
  JOIN normalized n ON n.message_id = ce.message_id
  LEFT JOIN urls u ON u.message_id = ce.message_id
  LEFT JOIN fetched f ON f.message_id = ce.message_id
  LEFT JOIN best b ON b.message_id = ce.message_id
),
answers AS (
  SELECT o.message_id, o.outcome,
         CAST(CASE o.outcome WHEN 'malformed' THEN 500 WHEN 'fetch_failed' THEN 503
              WHEN 'inference_failed' THEN 500 WHEN 'no_confident_prediction' THEN 503
              WHEN 'ok' THEN 200 END AS INTEGER) AS status,
         CASE WHEN o.outcome = 'ok' THEN c.noun END AS noun,
         CASE WHEN o.outcome = 'ok' THEN c.percent END AS percent,
         CASE WHEN o.outcome = 'ok' THEN c.caption END AS caption
  FROM outcomes o LEFT JOIN captions c ON o.message_id = c.message_id
)
