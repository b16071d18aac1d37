-- The records of each page's latest usable fetch.
SELECT page_offset, (generate_subscripts(records, 1) - 1)::INTEGER AS place, unnest(records) AS record
FROM (
    SELECT *, json_extract(document, '$[*]') AS records
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM call_api_pages)
    WHERE json_type(document) = 'ARRAY' AND len([r FOR r IN records IF json_type(r) <> 'OBJECT']) = 0
    QUALIFY row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
