WITH timed AS {{events_in_utc}},
findings AS (
    SELECT 'brute_force_login' AS alert_type, source_ip, time_bucket(INTERVAL 5 MINUTE, utc_ts) AS ts,
           source_name, source_order, count(*) AS observed
    FROM timed
    WHERE action = 'failed_login'
    GROUP BY 2, 3, 4, 5
    HAVING count(*) > 10
    UNION ALL
    SELECT 'port_scan', source_ip, time_bucket(INTERVAL 1 HOUR, utc_ts), source_name, source_order,
           count(DISTINCT port)
    FROM timed
    GROUP BY 2, 3, 4, 5
    HAVING count(DISTINCT port) > 50
)
SELECT alert_type, source_ip, ts, 'CRITICAL' AS severity, source_name, observed
FROM findings
QUALIFY row_number() OVER (PARTITION BY alert_type, source_ip, ts ORDER BY source_order) = 1
