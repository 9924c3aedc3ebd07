SELECT line_id, source_name,
       CASE WHEN problem IS NOT NULL THEN problem
            WHEN coalesce(body, '') = '' THEN 'blank'
            WHEN body LIKE '#%' THEN 'comment'
            WHEN source_ip IS NULL THEN 'no_match'
            ELSE 'bad_timestamp' END AS reason,
       line
FROM {{parsed_lines}}
WHERE problem IS NOT NULL OR ts IS NULL
