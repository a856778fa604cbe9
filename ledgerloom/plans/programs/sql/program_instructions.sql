SELECT tx_id, block_slot, block_time, tx_index, signer, unnest(instructions, max_depth := 2),
    generate_subscripts(instructions, 1)::INT AS instruction_number
FROM program_transactions WHERE success
