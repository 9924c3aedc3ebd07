SELECT line_id, source_name, log_type, utc_ts,
       floor((epoch_us(received_at) - epoch_us(utc_ts)) / 1e6)::BIGINT AS delay_seconds
FROM {{events_in_utc}}
