SELECT a.alert_no, a.source_ip, a.ts, count(p.alert_no) AS previous_incidents,
       count(*) FILTER (p.alert_type = a.alert_type) AS previous_same_type, max(p.ts) AS last_incident_ts
FROM alert_history a LEFT JOIN alert_history p ON p.source_ip = a.source_ip AND p.ts < a.ts
GROUP BY 1, 2, 3
