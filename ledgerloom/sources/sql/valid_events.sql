-- The distinct well-formed protocol events. '#' marks a raw amount and '[' a list.
WITH declared(names, fields) AS (VALUES
    ('OrderFulfilled', 'offerer recipient [offer [consideration'),
    ('Listed', 'tokenId onlyTo #price'),
    ('Delisted', 'tokenId'),
    ('EditionMinted', 'buyer #priorTokenId #quantity #totalPrice'),
    ('LoanTaken', 'lienId lender borrower collection #amount'),
    ('LoanRefinanced', 'lienId lender #amount'),
    ('LoanRepaid LoanSeized', 'lienId'),
    ('Supply Withdraw', 'reserve user #amount'),
    ('Borrow', 'reserve user #amount rateMode'),
    ('Repay', 'reserve user #amount repayer'),
    ('LiquidationCall', 'reserve user #amount liquidator'),
    ('FlashLoan', 'reserve user #amount #premium'),
    ('StakeDeposit', 'pubkey credentials #amountGwei'),
    ('TrancheDeposit', 'tokenId tranche #amount'),
    ('TrancheExtended', 'tokenId tranche newTranche #amount'),
    ('LockDeposit', 'user #amount #unlockTime'),
    ('LockWithdraw', 'user #amount'),
    ('VaultDeposit VaultWithdraw', '#amount'),
    ('Reinvest', '#totalDeposits #totalSupply'),
    ('FeeChanged', '#feePpm'),
    ('LiquidityChanged', '#amount0 #amount1'),
    ('RangeChanged', 'owner #tickLower #tickUpper #liquidity'),
    ('ProtocolFee', 'token #amount'),
    ('AuctionTrade', 'orderUid owner sellToken buyToken #sellAmount #buyAmount'),
    ('Interaction', 'selector'),
    ('Settlement', 'solver [orders'),
    ('RouterSwap', 'tokenIn tokenOut'),
    ('OfferMade', 'offerId maker sellToken #sellAmount #buyAmount'),
    ('OfferTaken', 'offerId #sellAmount #buyAmount'),
    ('OfferCancelled', 'offerId'),
    ('IncreasePosition DecreasePosition LiquidatePosition',
        'account indexToken collateralToken isLong #size #collateral #fee'),
    ('IndexState', 'series #amount'),
    ('TransferSent TransferBonded', 'transferId user token #amount'),
    ('MessageSent', 'toChain #fee'),
    ('EscrowCreated', 'hashlock side #amount'),
    ('AnswerUpdated', 'feed #answer #decimals'),
    ('OraclePaid', 'admin token #amount'),
    ('ProposalCreated', 'proposalId #endTime'),
    ('VoteCast', 'proposalId voter support #weight'),
    ('ProposalCanceled', 'proposalId'),
    ('SchemaRegistered', 'uid schema'),
    ('Attested', 'uid schemaUid attester recipient request'),
    ('Revoked', 'uid'),
    ('AirdropClaimed ShareTraded', 'user token #amount'),
    ('ReferralPaid', 'user token #amount referrer'),
    ('AddressChanged', 'node name address'),
    ('UserOperation', 'opHash sender paymaster success #gasCost'),
    ('WalletCreated', 'wallet'),
    ('CoverAllocated', 'coverId owner pool token #sumAssured #allocation')
),
required AS (
    SELECT event_name, field[1] AS mark, ltrim(field, '#[') AS field
    FROM declared, unnest(string_split(names, ' ')) n(event_name),
        unnest(string_split(fields, ' ')) f(field)
),
parsed AS (SELECT DISTINCT * EXCLUDE (params), TRY_CAST(params AS JSON) AS p FROM decoded_events)
SELECT parsed.* FROM parsed JOIN required USING (event_name)
GROUP BY ALL
HAVING bool_and(coalesce(
    json_type(p, '$.' || field) = if(mark = '[', 'ARRAY', 'VARCHAR')
    AND (mark <> '#' OR regexp_full_match(p ->> ('$.' || field), '-?[0-9]{1,38}')), false))
