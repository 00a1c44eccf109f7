SELECT first_pos, exchange_group, code_count, codes FROM $exchange_codes_by_group
