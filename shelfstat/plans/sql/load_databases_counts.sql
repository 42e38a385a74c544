SELECT * FROM l_databases_counts
