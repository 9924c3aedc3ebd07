WITH sections AS (
    SELECT ts::DATE AS report_day, severity, count(*) AS alerts,
           list_concat([chr(10) || severity || ' (' || count(*) || '):', repeat('-', 30)],
                       flatten(list([block, ''] ORDER BY alert_no))) AS pieces
    FROM {{reportable_alerts}} JOIN {{alert_text_blocks}} USING (alert_no)
    GROUP BY 1, 2
), digests AS (
    SELECT report_day,
           list_concat(['Security Alert Summary (' || sum(alerts) || if(sum(alerts) = 1, ' alert)', ' alerts)'),
                        repeat('=', 50), ''],
                       flatten(list(pieces ORDER BY severity)),
                       [chr(10) || 'End of Report']) AS pieces
    FROM sections
    GROUP BY report_day
)
SELECT report_day, generate_subscripts(pieces, 1) AS position, unnest(pieces) AS piece FROM digests
