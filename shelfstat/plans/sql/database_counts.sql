SELECT l.library_name, d.local_cooperative_agreements, d.state_licensed_databases,
       CAST(d.local_cooperative_agreements AS BIGINT) + CAST(d.state_licensed_databases AS BIGINT)
           AS total_databases
FROM l_libraries l JOIN l_databases_counts d ON l.databases_count_id = d.databases_count_id
ORDER BY total_databases DESC, l.library_id
