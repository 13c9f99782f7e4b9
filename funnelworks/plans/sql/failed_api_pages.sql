SELECT *, CASE WHEN http_status = 200 THEN 'json invalido' ELSE 'error http' END AS motivo
FROM api_pages
ANTI JOIN readable_pages USING (page_id)
WHERE endpoint = 'insights'
