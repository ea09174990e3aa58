SELECT source_csv, received_at::DATE AS arrival_day, count(*) AS row_count,
    count(*) FILTER (received_at > modified_at + INTERVAL 24 HOURS) AS late_count,
    floor(max(epoch_us(received_at) - epoch_us(modified_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM listings JOIN editions USING (source_csv)
GROUP BY ALL
