-- uses: coin_prices
WITH answers AS (FROM decoded_events WHERE event_name = 'AnswerUpdated'),
reports AS (
    SELECT t.* FROM chain_transactions t SEMI JOIN answers a
        ON (a.blockchain, a.tx_hash, contract_address) = (t.blockchain, t.tx_hash, to_address)
    WHERE success
),
reverts AS (
    SELECT t.* FROM chain_transactions t SEMI JOIN reports USING (blockchain, from_address)
    SEMI JOIN answers a ON a.blockchain = t.blockchain AND contract_address = t.to_address
    WHERE NOT t.success
),
fees AS (
    SELECT *, gas_price / 1e18 * gas_used + coalesce(l1_fee, 0) / 1e18 AS fee
    FROM (FROM reports UNION ALL FROM reverts)
    LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
)
SELECT blockchain, from_address AS operator_address, block_time::DATE AS block_date,
    count(*) FILTER (success) AS fulfilled_txs,
    coalesce(sum(fee) FILTER (success), 0) AS fulfilled_fee,
    if(fulfilled_txs = 0, 0, sum(fee * usd) FILTER (success)) AS fulfilled_fee_usd,
    count(*) FILTER (NOT success) AS reverted_txs,
    coalesce(sum(fee) FILTER (NOT success), 0) AS reverted_fee,
    if(reverted_txs = 0, 0, sum(fee * usd) FILTER (NOT success)) AS reverted_fee_usd
FROM fees GROUP BY 1, 2, 3
