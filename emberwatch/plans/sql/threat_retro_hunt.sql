WITH spans AS (
    SELECT indicator, updated_at AS listed_from, withdrawn,
           lead(updated_at) OVER (PARTITION BY feed, indicator ORDER BY updated_at, entry_id) AS listed_until
    FROM (SELECT DISTINCT * FROM ip_reputation)
    QUALIFY NOT withdrawn AND listed_until IS DISTINCT FROM listed_from
), judged AS (
    SELECT event_id, source_name, source_ip, user_name, action, ts, received_at,
           bool_or(listed_from <= received_at AND coalesce(received_at < listed_until, true)) AS was_listed,
           bool_or(indicator IS NOT NULL AND listed_until IS NULL) AS is_listed,
           min(listed_from) FILTER (listed_from > received_at) AS next_listed
    FROM security_events LEFT JOIN spans ON indicator = source_ip
    GROUP BY ALL
)
SELECT event_id, source_name, source_ip, user_name, action, ts, received_at,
       CASE WHEN was_listed AND is_listed THEN 'known' WHEN is_listed THEN 'missed'
            WHEN was_listed THEN 'cleared' ELSE 'unlisted' END AS outcome,
       CASE WHEN outcome = 'missed' THEN next_listed END AS listed_at
FROM judged
