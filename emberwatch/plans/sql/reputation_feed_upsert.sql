SELECT feed, indicator, entry_id, category, score, updated_at
FROM ip_reputation
QUALIFY row_number() OVER (PARTITION BY feed, indicator ORDER BY updated_at DESC, entry_id DESC) = 1
    AND NOT withdrawn
