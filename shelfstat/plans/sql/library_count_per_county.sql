SELECT s.state_alpha_code, c.county_name, c.county_population,
       CAST(count(l.library_id) AS BIGINT) AS library_count
FROM l_counties c
JOIN l_states s ON c.state_code = s.state_code
JOIN l_libraries l ON c.county_code = l.county_code
GROUP BY s.state_alpha_code, c.county_name, c.county_population
ORDER BY library_count DESC, s.state_alpha_code, c.county_name, c.county_population
