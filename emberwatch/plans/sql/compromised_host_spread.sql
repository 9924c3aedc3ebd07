WITH RECURSIVE logins AS MATERIALIZED (
    SELECT DISTINCT event_id, ts, source_ip, hostname,
           source_ip IN (SELECT indicator FROM {{reputation_feed_upsert}}) AS direct
    FROM security_events
    WHERE action IN ('accepted_login', 'successful_login')
      AND ts IS NOT NULL AND source_ip IS NOT NULL AND hostname IS NOT NULL
), tainted AS (
    SELECT * FROM logins WHERE direct
    UNION
    SELECT l.*
    FROM tainted t JOIN host_inventory h USING (hostname) JOIN logins l ON l.source_ip = h.host_ip AND l.ts > t.ts
)
SELECT hostname, ts AS exposed_at, event_id AS entry_event_id, direct, team
FROM tainted LEFT JOIN host_inventory USING (hostname)
QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY ts, event_id) = 1
