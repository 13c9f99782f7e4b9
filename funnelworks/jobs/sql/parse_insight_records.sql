WITH records AS (
    SELECT
        page_id, generate_subscripts(page -> '$.data[*]', 1)::INT AS posicion, fetched_at,
        unnest(page -> '$.data[*]') AS record
    FROM readable_pages
    WHERE endpoint = 'insights'
),
fields AS (
    SELECT
        *,
        [
            [
                json_extract_string(record, path)
                FOR path IN [
                    '$."' || name || '"', '$.' || name,
                    '$.' || split_part(name, '.', 2), '$.' || replace(name, '.', '_')
                ]
                IF json_exists(record, path)
            ][1]
            FOR name IN [
                'campaign.name', 'campaign.spend', 'campaign.clicks', 'campaign.impressions', 'metadata.readable_time'
            ]
        ] AS found
    FROM records
),
typed AS (
    SELECT
        *,
        [
            if(isfinite(number), number, 0)
            FOR number IN [try_cast(regexp_extract(text, '^[-+.\deE\s]+$') AS DOUBLE) FOR text IN found[2:4]]
        ] AS measures,
        [
            CASE
                WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN try_cast(text[:10] AS DATE)
                WHEN regexp_full_match(text, '\d{10}|\d{13}')
                    THEN timezone('America/Mexico_City', to_timestamp(try_cast(text[:10] AS BIGINT)))::DATE
                ELSE try_strptime(text, ['%b %d, %Y', '%B %d, %Y'])::DATE
            END
            FOR text IN [found[5], record ->> 'readable_time', record ->> 'date', record ->> 'day']
        ] AS days
    FROM fields
)
SELECT
    page_id, posicion, fetched_at, nullif(found[1], '') AS campana,
    coalesce(days[1], days[2], days[3], days[4]) AS fecha,
    measures[1] AS spend_mxn, measures[2] AS clics, measures[3] AS impresiones
FROM typed
