WITH RECURSIVE contacts AS (
    SELECT nid, 'phone' AS kind, telefono AS contact FROM leads WHERE telefono NOT IN ('', '0000000000')
    UNION
    SELECT nid, 'mail', correo FROM leads WHERE correo <> ''
),
links AS (
    SELECT DISTINCT unnest([nid, earliest]) AS near, unnest([earliest, nid]) AS far
    FROM (SELECT nid, min(nid) OVER (PARTITION BY kind, contact) AS earliest FROM contacts WHERE nid IS NOT NULL)
),
reachable AS (
    SELECT nid AS origin, nid FROM leads WHERE nid IS NOT NULL
    UNION
    SELECT origin, far FROM reachable JOIN links ON near = nid WHERE far > origin
)
SELECT nid, min(origin) AS persona, count(*) OVER (PARTITION BY persona) AS leads
FROM reachable
GROUP BY nid
