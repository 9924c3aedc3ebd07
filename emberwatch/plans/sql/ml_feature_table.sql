WITH features AS (
    SELECT *, hour(window_start)::INTEGER AS hour_of_day, (isodow(window_start) - 1)::INTEGER AS day_of_week
    FROM {{counts_by_source_ip}}
)
SELECT *,
    coalesce((event_count - avg(event_count) OVER w) / nullif(stddev_pop(event_count) OVER w, 0), 0) AS scaled_count,
    coalesce((hour_of_day - avg(hour_of_day) OVER w) / nullif(stddev_pop(hour_of_day) OVER w, 0), 0) AS scaled_hour,
    coalesce((day_of_week - avg(day_of_week) OVER w) / nullif(stddev_pop(day_of_week) OVER w, 0), 0) AS scaled_day
FROM features
WINDOW w AS (PARTITION BY source_name)
