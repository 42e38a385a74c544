WITH -- Libraries counted per county and schools per state, then put side by side.
libraries AS (SELECT state_code, county_code, count(*) AS libraries_count FROM l_libraries GROUP BY ALL),
schools AS (SELECT state_code, count(*) AS schools_count FROM l_schools GROUP BY ALL)
SELECT county_code, state_code, schools_count, libraries_count
FROM libraries
JOIN schools USING (state_code)
SEMI JOIN l_counties USING (state_code, county_code)
SEMI JOIN l_states USING (state_code)
ORDER BY libraries_count DESC, schools_count DESC, state_code, county_code
LIMIT 10
