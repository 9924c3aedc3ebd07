WITH RECURSIVE guesses AS MATERIALIZED (
    SELECT source_ip, hostname, user_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS n
    FROM security_events
    WHERE action = 'failed_login' AND ts IS NOT NULL AND source_ip IS NOT NULL
      AND hostname IS NOT NULL AND user_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
), links AS MATERIALIZED (
    SELECT DISTINCT a.source_ip AS a, b.source_ip AS b
    FROM guesses a JOIN guesses b USING (hostname, user_name, hour_start)
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS source_ip, min(b) AS campaign, count(*) AS campaign_size,
       (SELECT sum(n) FROM guesses WHERE guesses.source_ip = a)::BIGINT AS failed_logins
FROM reach
GROUP BY a
HAVING count(*) > 1
