-- The parsed lines of active sources that have a time in UTC.
WITH zoned AS (
    SELECT *, regexp_extract(split_part(written, ' ', 2), '^[+-]\d{4}$') AS written_zone
    FROM {{parsed_lines}}
    WHERE problem IS NULL AND source_ip IS NOT NULL
), candidates AS (
    SELECT *, try_strptime((year(received_at) + unnest([-1, 0, 1])) || ' ' || written, '%Y %b %d %H:%M:%S') AS utc_ts
    FROM zoned
    WHERE kind = 'ssh'
    UNION ALL
    SELECT *, ts - to_minutes(coalesce((CASE WHEN written_zone[1] = '-' THEN -1 ELSE 1 END)
                  * (60 * try_cast(written_zone[2:3] AS INTEGER) + try_cast(written_zone[4:5] AS INTEGER)), 0))
    FROM zoned
    WHERE kind != 'ssh'
)
SELECT *
FROM candidates
WHERE utc_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY abs(epoch_us(utc_ts) - epoch_us(received_at)), utc_ts) = 1
