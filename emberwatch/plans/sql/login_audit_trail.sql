WITH attempts AS (
    SELECT *, count(*) FILTER (action = 'failed_login') OVER (PARTITION BY user_name ORDER BY ts, event_id) AS failures
    FROM (SELECT DISTINCT * FROM security_events WHERE ts IS NOT NULL AND user_name IS NOT NULL)
)
SELECT event_id, user_name, ts, source_name, hostname, source_ip, lag(ts) OVER account AS previous_login_ts,
       failures - lag(failures, 1, 0) OVER account AS failures_since,
       CASE WHEN source_ip IS NOT NULL
            THEN row_number() OVER (PARTITION BY user_name, source_ip ORDER BY ts, event_id) = 1 END AS new_address
FROM attempts
WHERE action IN ('accepted_login', 'successful_login')
WINDOW account AS (PARTITION BY user_name ORDER BY ts, event_id)
