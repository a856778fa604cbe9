-- uses: program_swap_roles
SELECT * EXCLUDE (is_front, is_back, is_victim) FROM program_swap_roles WHERE is_victim
