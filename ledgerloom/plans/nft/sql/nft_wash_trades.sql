-- uses: nft_trades, first_funded_by, address_registry, lending_flash_loans
WITH funders AS (
    SELECT f.* FROM first_funded_by f ANTI JOIN address_registry r
        ON r.blockchain = f.blockchain AND r.address = funder AND category IN ('exchange', 'bridge')
),
histories AS (
    SELECT blockchain, t.tx_hash, t.evt_index, t.line_index, t.buyer, t.seller,
        count(*) FILTER (o.buyer = t.seller AND o.seller = t.buyer) AS mirrors,
        count(*) FILTER (o.token_standard = 'erc721' AND o.buyer = t.buyer) AS buys,
        count(*) FILTER (o.token_standard = 'erc721' AND o.seller = t.seller) AS sells
    FROM nft_trades t LEFT JOIN nft_trades o USING (blockchain, nft_contract_address, token_id)
    GROUP BY ALL
),
tested AS (
    SELECT h.* EXCLUDE (mirrors, buys, sells), coalesce(buyer = seller, false) AS same_party,
        mirrors > 0 AS back_and_forth, greatest(buys, sells) >= 3 AS bought_or_sold_3x,
        EXISTS (
            SELECT 1 FROM funders b JOIN funders s USING (blockchain)
            WHERE b.blockchain = h.blockchain AND b.address = buyer AND s.address = seller
                AND (b.funder = s.funder OR b.funder = seller OR s.funder = buyer)
        ) AS same_funder,
        (blockchain, tx_hash) IN (SELECT (blockchain, tx_hash) FROM lending_flash_loans)
            AS flash_loan
    FROM histories h
)
SELECT *,
    same_party OR back_and_forth OR bought_or_sold_3x OR same_funder OR flash_loan AS is_wash_trade
FROM tested
