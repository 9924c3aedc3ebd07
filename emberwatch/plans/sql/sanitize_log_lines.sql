WITH spelled AS (
    SELECT line_id, line,
           list_transform(string_split(line, ''), lambda c: CASE
               WHEN regexp_matches(
                   c, '[\x00-\x08\x0a-\x1f\x7f-\x9f\x{200b}-\x{200f}\x{2028}-\x{202e}\x{2066}-\x{2069}\x{feff}]')
               THEN '\' || printf('u%04X', unicode(c)) ELSE c END) AS pieces
    FROM log_lines
)
SELECT line_id, CASE WHEN line = '' THEN '' ELSE array_to_string(pieces, '') END AS safe_line,
       coalesce(len(list_filter(pieces, lambda piece: length(piece) = 6)), 0)::INTEGER AS unsafe_count
FROM spelled
