WITH listings AS (
    SELECT a.submission_id, r.*
    FROM incoming_alerts a JOIN ip_reputation r ON r.indicator = a.source_ip AND r.updated_at <= a.ts
    QUALIFY row_number() OVER (PARTITION BY submission_id, feed ORDER BY updated_at DESC, entry_id DESC) = 1
        AND NOT withdrawn
)
SELECT submission_id, source_ip, ts, count(feed) OVER (PARTITION BY submission_id) AS listing_feeds,
       feed, category, score
FROM incoming_alerts LEFT JOIN listings USING (submission_id)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY score DESC NULLS LAST, entry_id DESC) = 1
