SELECT * FROM chain_traces WHERE success AND trace_type = 'create' AND contract_address IS NOT NULL
