SELECT * FROM l_states
