SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(*) AS deliveries,
       count(DISTINCT notice_id) AS event_count, count(*) FILTER (delay > 3600) AS late_deliveries,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM stage_notices)
GROUP BY ALL
