-- uses: program_swap_roles
SELECT * EXCLUDE (is_victim) FROM program_swap_roles WHERE is_front OR is_back
