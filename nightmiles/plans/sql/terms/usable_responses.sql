SELECT *
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM place_responses)
WHERE http_status = 200 AND json_type(page) = 'OBJECT'
