SELECT s.state_code, s.state_alpha_code, CAST(count(*) AS BIGINT) AS libraries
FROM l_states s JOIN l_libraries l ON l.state_code = s.state_code
WHERE NOT EXISTS (SELECT 1 FROM l_schools sc WHERE sc.state_code = s.state_code)
GROUP BY s.state_code, s.state_alpha_code
