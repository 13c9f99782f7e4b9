-- Successful responses whose whole body is one JSON object.
SELECT page_id, endpoint, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS page
FROM api_pages
WHERE http_status = 200 AND json_type(page) = 'OBJECT'
