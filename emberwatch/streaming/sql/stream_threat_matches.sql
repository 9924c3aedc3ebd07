SELECT event_id, source_name, ts, source_ip, count(DISTINCT feed) AS listing_feeds, max(score) AS max_score
FROM security_events JOIN {{reputation_feed_upsert}} ON indicator = source_ip
GROUP BY 1, 2, 3, 4
