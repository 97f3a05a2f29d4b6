regexp_full_match(status, '5[0-9][0-9]')
