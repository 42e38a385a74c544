SELECT c.state_code, c.county_code, c.county_population, CAST(count(*) AS BIGINT) AS libraries,
       CAST(sum(st.librarians + st.employees) AS DECIMAL(38,0)) AS total_staff,
       CAST(10000 * sum(st.librarians + st.employees) AS DOUBLE)
           / NULLIF(CAST(c.county_population AS DOUBLE), 0) AS staff_per_10k_residents
FROM l_counties c JOIN l_states s ON s.state_code = c.state_code
JOIN l_libraries l ON l.state_code = c.state_code AND l.county_code = c.county_code
JOIN l_staff_members_counts st ON l.staff_members_count_id = st.staff_members_count_id
GROUP BY c.state_code, c.county_code, c.county_population
