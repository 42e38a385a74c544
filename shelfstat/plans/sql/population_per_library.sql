WITH -- Residents of each county with libraries, shared among them; the state must have a school.
libraries AS (SELECT state_code, county_code, count(*) AS library_count FROM l_libraries GROUP BY ALL)
SELECT state_code, county_population, library_count,
       CAST(county_population // library_count AS BIGINT) AS county_population_over_library_count
FROM l_counties
JOIN libraries USING (state_code, county_code)
SEMI JOIN l_states USING (state_code)
SEMI JOIN l_schools USING (state_code)
ORDER BY county_population_over_library_count DESC, state_code, county_code
