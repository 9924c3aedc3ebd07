SELECT printf('ALERT_%06d', row_number() OVER (ORDER BY received_at, submission_id)) AS alert_id,
       submission_id, alert_type,
       CASE WHEN severity IN ('CRITICAL', 'HIGH') THEN 'CRITICAL' WHEN severity = 'WARNING' THEN 'WARNING'
            ELSE 'INFO' END AS severity,
       ts, source_ip, coalesce(details, []) AS details,
       list_concat([{'name': 'description', 'value': coalesce(description, '')}], coalesce(context, [])) AS context
FROM incoming_alerts
WHERE submission_id IN (SELECT kept_submission_id FROM {{alert_storm_audit}})
