WITH pop AS (
    SELECT c.state_code, CAST(sum(c.county_population) AS BIGINT) AS state_population
    FROM l_counties c GROUP BY c.state_code)
SELECT sc.school_name, s.state_alpha_code, p.state_population
FROM l_schools sc JOIN l_states s ON sc.state_code = s.state_code
JOIN pop p ON p.state_code = s.state_code
