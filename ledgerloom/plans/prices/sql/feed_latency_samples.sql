-- uses: quotes
-- The exact figures of the latency monitor, and the sorted samples behind its quantiles.
WITH series AS (
    SELECT recorded_at, trunc(epoch(recorded_at - max(price_minute)))::BIGINT AS latency
    FROM quotes JOIN generate_series(
        TIMESTAMP '2024-03-03 10:00', TIMESTAMP '2024-03-03 12:00', INTERVAL 1 HOUR) r(recorded_at)
        ON loaded_at <= recorded_at
        AND price_minute BETWEEN recorded_at - INTERVAL 7 DAY AND recorded_at
    GROUP BY recorded_at, blockchain, contract_address, symbol
)
SELECT recorded_at, count(*) AS series_count, max(latency) AS max_latency,
    list_sort(list(latency)) AS samples
FROM series GROUP BY ALL
