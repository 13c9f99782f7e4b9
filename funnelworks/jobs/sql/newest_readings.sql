-- The newest insight record of every campaign-day; the unnamed records form one campaign.
SELECT DISTINCT ON (campana, fecha) *
FROM parse_insight_records
WHERE fecha IS NOT NULL
ORDER BY fetched_at DESC, page_id DESC, posicion DESC
