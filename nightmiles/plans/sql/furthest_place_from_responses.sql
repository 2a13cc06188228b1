WITH latest AS (
  SELECT lookup_id, request_path, response_id,
         [link FOR link IN json_extract(page, '$.links[*]')
          IF json_extract_string(link, '$.rel') = 'last'][1] AS last_link
  FROM usable_responses
  QUALIFY row_number() OVER (
    PARTITION BY lookup_id, request_path ORDER BY fetched_at DESC, response_id DESC) = 1
), pages AS (
  SELECT *,
         CASE WHEN json_type(last_link, '$.href') = 'VARCHAR'
              THEN last_link ->> '$.href' END AS last_path
  FROM latest
), starts AS (
  SELECT * FROM place_responses
  QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY fetched_at, response_id) = 1
), last_entries AS (
  SELECT * FROM listed_places QUALIFY position = max(position) OVER (PARTITION BY response_id)
)
SELECT s.lookup_id, s.device_id,
       CASE WHEN f.response_id IS NULL THEN 'no_first_page'
            WHEN f.last_path IS NULL THEN 'no_last_link'
            WHEN l.response_id IS NULL THEN 'no_last_page'
            WHEN e.response_id IS NULL THEN 'empty_page'
            ELSE 'found' END AS outcome,
       e.place_id, e.name AS place_name, e.wiki_id
FROM starts s
LEFT JOIN pages f ON f.lookup_id = s.lookup_id AND f.request_path = s.request_path
LEFT JOIN pages l ON l.lookup_id = s.lookup_id AND l.request_path = f.last_path
LEFT JOIN last_entries e ON e.response_id = l.response_id
