SELECT url, count(*) OVER (PARTITION BY url) AS n_attempts, count(*) FILTER (NOT ok) OVER (PARTITION BY url) AS n_failed,
    archive_id, http_status, ok, CASE WHEN ok THEN coalesce(octet_length(body), 0) END AS n_bytes
FROM (SELECT *, http_status IS NOT DISTINCT FROM 200 AS ok FROM retail_archives)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ok DESC, fetched_at DESC, archive_id DESC) = 1
