WITH connections AS (
    SELECT *, count(DISTINCT port) OVER (PARTITION BY source_ip, date_trunc('hour', ts)) > 50 AS in_scan
    FROM {{parse_custom_firewall}}
    WHERE port IS NOT NULL
), owners AS (
    SELECT host_ip AS target_ip, list_sort(list(DISTINCT team)) AS teams
    FROM host_inventory WHERE team IS NOT NULL GROUP BY 1
)
SELECT target_ip, port, count(*) AS allowed_connections, count(DISTINCT source_ip) AS client_count,
       count(*) FILTER (in_scan) AS scan_connections, count(DISTINCT source_ip) FILTER (in_scan) AS scanner_count,
       min(ts) FILTER (in_scan) AS first_scanned_at, coalesce(any_value(teams), []) AS teams
FROM connections LEFT JOIN owners USING (target_ip)
WHERE action = 'allow' AND target_ip IS NOT NULL
GROUP BY 1, 2
