-- The native coin of each chain, and the address that stands for it.
SELECT *, '0x' || repeat('0', 40) AS token_address
FROM (VALUES ('alder', 'ALD', 18), ('birch', 'ALD', 18), ('cedar', 'CED', 18), ('larch', 'LAR', 9))
    AS coins(blockchain, symbol, decimals)
