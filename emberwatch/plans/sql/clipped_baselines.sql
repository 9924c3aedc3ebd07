WITH RECURSIVE clipping AS (
    SELECT source_name, 0 AS rounds, count(*) AS all_windows, list(event_count) AS kept
    FROM {{counts_by_source_ip}}
    GROUP BY source_name
    UNION ALL
    SELECT source_name, rounds + 1, all_windows, remaining
    FROM (SELECT *, list_filter(kept, lambda n: round(abs(n - mean) / std, 12) <= 3) AS remaining
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM clipping)
          WHERE std > 0)
    WHERE len(remaining) < len(kept)
)
SELECT source_name, rounds, len(kept) AS kept_windows, all_windows - len(kept) AS removed_windows,
       list_avg(kept) AS mean, list_stddev_samp(kept) AS std, list_max(kept) AS max_kept
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY source_name)
