SELECT c.state_code, c.county_code, c.county_name, c.county_population
FROM l_counties c JOIN l_states s ON s.state_code = c.state_code
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l
                  WHERE l.state_code = c.state_code AND l.county_code = c.county_code)
