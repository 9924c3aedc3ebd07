WITH worded AS (
    SELECT line_id, source_name, regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\pZ]+') AS words
    FROM log_lines
    WHERE source_name IN (SELECT source_name FROM log_sources WHERE lower(log_type) = 'firewall')
), pairs AS (
    SELECT line_id, source_name, words[1] AS written, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), fields AS (
    SELECT line_id, source_name, written,
           nullif(arg_max(word[5:], place) FILTER (word LIKE 'src=%'), '') AS source_ip,
           nullif(arg_max(word[5:], place) FILTER (word LIKE 'dst=%'), '') AS target_ip,
           nullif(arg_max(word[8:], place) FILTER (word LIKE 'action=%'), '') AS action,
           nullif(arg_max(word[7:], place) FILTER (word LIKE 'proto=%'), '') AS protocol,
           arg_max(word[5:], place) FILTER (word LIKE 'dpt=%') AS dpt
    FROM pairs
    GROUP BY line_id, source_name, written
)
SELECT line_id, source_name, try_strptime(written, '%Y-%m-%dT%H:%M:%S') AS ts, source_ip, target_ip, action,
       protocol, CASE WHEN regexp_full_match(dpt, '[0-9]+') THEN try_cast(dpt AS INTEGER) END AS port
FROM fields
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND ts IS NOT NULL AND source_ip IS NOT NULL
