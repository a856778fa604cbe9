SELECT * FROM chain_traces
WHERE success AND value_raw > 0
    AND coalesce(call_type, '') NOT IN ('delegatecall', 'callcode', 'staticcall')
