SELECT name_key, abbreviation, state_code FROM name_lookup
