"""Reference DuckDB SQL that tests use to compute the expected results of corpus queries."""

PAGE_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS latest FROM payloads),
typed AS (SELECT *, strlen(payload) >= 1000 AND page_id < latest AS is_revisit FROM grouped)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN latest END AS refers_to
FROM typed
"""
