WITH periods AS (
    SELECT *, unnest(['5min', 'hour', 'day']) AS grain, unnest([5, 60, 1440]) AS length
    FROM security_events
    WHERE ts IS NOT NULL
), scoped AS (
    SELECT *, unnest(['source', 'family', 'total']) AS scope, unnest([source_name, log_type, 'all']) AS name
    FROM periods
)
SELECT grain, scope, name, time_bucket(to_minutes(length), ts) AS period_start, count(*) AS event_count,
       count(*) FILTER (action = 'failed_login') AS failed_logins,
       count(*) FILTER (status BETWEEN 400 AND 599) AS http_errors, count(DISTINCT source_ip) AS unique_ips
FROM scoped
GROUP BY 1, 2, 3, 4
