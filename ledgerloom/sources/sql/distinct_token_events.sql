SELECT DISTINCT *,
    CASE WHEN regexp_full_match(amount_raw, '-?[0-9]{1,38}')
        THEN amount_raw::DECIMAL(38, 0) END AS amount
FROM token_events
