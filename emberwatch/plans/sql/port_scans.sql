SELECT source_name, window_start, source_ip, 'port_scan' AS alert_type, 'HIGH' AS severity,
       unique_ports, total_connections,
       'Potential port scan: ' || unique_ports || ' unique ports from ' || source_ip AS description
FROM {{port_profiles}}
WHERE unique_ports > 50
