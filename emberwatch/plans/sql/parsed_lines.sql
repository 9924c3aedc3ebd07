-- Every raw line with its source's settings and the fields that its format finds in it.
WITH routed AS (
    SELECT l.*, s.source_order, lower(s.log_type) AS kind,
           CASE WHEN s.source_name IS NULL THEN 'unknown_source'
                WHEN s.enabled = false OR coalesce(s.path, '') = '' OR coalesce(s.log_type, '') = ''
                    THEN 'inactive_source'
                WHEN lower(s.log_type) NOT IN ('apache', 'ssh', 'windows') THEN 'unknown_type' END AS problem,
           regexp_replace(l.line, '^[\t-\r\x1c-\x1f\x85\pZ]+', '') AS body
    FROM log_lines l LEFT JOIN log_sources s ON s.source_name = l.source_name
), cut AS (
    SELECT *,
        regexp_extract(CASE WHEN kind = 'apache' THEN body END, replace(replace(
            '^([0-9.]+)\s+[\w.-]+\s+([\w.-]+)\s+\[([^\]]+)\]\s+"([^"]*)"\s+([0-9]+)\s+([0-9]+|-)',
            '\s', '[\t-\r\x1c-\x1f\x85\pZ]'), '\w', '\pL\pN_'),
            ['ip', 'account', 'written', 'request', 'status', 'size']) AS web,
        regexp_extract(CASE WHEN kind = 'ssh' THEN body END, replace(replace(replace(
            '^(\w+\s+[0-9]+\s+[0-9:]+)\s+(\S+)\s+sshd\[[0-9]+\]:\s+'
            || '(?:Failed password for (?:invalid user )?|Accepted (\S+) for )(\S+) from ([0-9.]+) port ([0-9]+)',
            '\s', '[\t-\r\x1c-\x1f\x85\pZ]'), '\S', '[^\t-\r\x1c-\x1f\x85\pZ]'), '\w', '[\pL\pN_]'),
            ['written', 'host', 'auth', 'account', 'ip', 'port']) AS ssh,
        regexp_extract(CASE WHEN kind = 'windows' THEN body END, replace(replace(
            '^([0-9-]+\s+[0-9:]+),([0-9]+),"([^"]+)",([0-9.]+),(\S+)',
            '\s', '[\t-\r\x1c-\x1f\x85\pZ]'), '\S', '[^\t-\r\x1c-\x1f\x85\pZ]'),
            ['written', 'code', 'message', 'ip', 'account']) AS win
    FROM routed
), spaced AS (
    SELECT *,
           nullif(coalesce(web.ip, ssh.ip, win.ip), '') AS source_ip,
           trim(regexp_replace(coalesce(web.written, ssh.written, win.written),
                               '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS written,
           trim(regexp_replace(web.request, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS request
    FROM cut
)
SELECT line_id, source_name, source_order, received_at, line, kind, problem, body, written, source_ip,
       CASE kind WHEN 'apache' THEN 'apache_access' WHEN 'ssh' THEN 'ssh_auth' ELSE 'windows_event' END AS log_type,
       CASE WHEN kind = 'apache' AND regexp_matches(written, '^\d\d?/[A-Za-z]{3}/\d{4}:')
                THEN try_strptime(split_part(written, ' ', 1), '%d/%b/%Y:%H:%M:%S')
            WHEN kind = 'ssh' THEN try_strptime('1900 ' || written, '%Y %b %d %H:%M:%S')
            WHEN kind = 'windows' AND regexp_matches(written, '^\d{4}-')
                THEN try_strptime(written, '%Y-%m-%d %H:%M:%S') END AS ts,
       coalesce(nullif(web.account, '-'), ssh.account, win.account) AS user_name,
       CASE WHEN kind = 'ssh' THEN CASE WHEN coalesce(ssh.auth, '') = '' THEN 'failed_login' ELSE 'accepted_login' END
            WHEN kind = 'windows' THEN CASE try_cast(win.code AS INTEGER)
                WHEN 4624 THEN 'successful_login' WHEN 4625 THEN 'failed_login'
                WHEN 4688 THEN 'process_creation' WHEN 4697 THEN 'service_installed' ELSE 'unknown' END
       END AS action,
       ssh.host AS hostname,
       try_cast(ssh.port AS INTEGER) AS port,
       nullif(ssh.auth, '') AS auth_type,
       CASE WHEN kind = 'apache' THEN coalesce(nullif(split_part(request, ' ', 1), ''), 'UNKNOWN') END AS method,
       CASE WHEN kind = 'apache' THEN coalesce(nullif(split_part(request, ' ', 2), ''), '/') END AS path,
       try_cast(web.status AS INTEGER) AS status,
       CASE WHEN web.size = '-' THEN 0 ELSE try_cast(web.size AS BIGINT) END AS bytes_sent,
       try_cast(win.code AS INTEGER) AS event_code,
       win.message AS description
FROM spaced
