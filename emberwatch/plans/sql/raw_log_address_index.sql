WITH runs AS (
    SELECT line_id, source_name, received_at::DATE AS day,
           trim(unnest(regexp_extract_all(line, '[0-9.]+')), '.') AS address
    FROM log_lines
)
SELECT address, line_id, source_name, day, count(*)::INTEGER AS mentions
FROM runs
WHERE regexp_full_match(address, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
  AND list_max(list_transform(string_split(address, '.'), lambda part: try_cast(part AS INTEGER))) <= 255
GROUP BY 1, 2, 3, 4
