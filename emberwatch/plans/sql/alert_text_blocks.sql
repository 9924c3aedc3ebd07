WITH named AS (
    SELECT *, list_filter(coalesce(details, []), lambda e: e.name IS NOT NULL) AS shown_details,
           list_filter(coalesce(context, []), lambda e: e.name IS NOT NULL) AS shown_context
    FROM alert_history
)
SELECT alert_no,
       array_to_string(list_concat(
           ['[' || severity || '] ' || upper(replace(alert_type, '_', ' ')),
            printf('  Alert ID: ALERT_%06d', alert_no),
            '  Time: ' || strftime(ts, '%Y-%m-%d %H:%M:%S')],
           list_transform(shown_details, lambda e: '  ' || array_to_string(
               list_transform(regexp_extract_all(replace(e.name, '_', ' '), '\pL+|\PL+'),
                              lambda run: upper(run[1]) || lower(run[2:])), '') || ': ' || coalesce(e.value, 'None')),
           CASE WHEN len(shown_context) > 0 THEN ['  Context:'] ELSE [] END,
           list_transform(shown_context, lambda e: '    - ' || e.name || ': ' || coalesce(e.value, 'None'))
       ), chr(10)) AS block
FROM named
