SELECT submission_id, alert_type, source_ip, ts, severity FROM {{alert_intake}}
