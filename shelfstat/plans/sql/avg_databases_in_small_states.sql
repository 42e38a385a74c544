WITH -- Databases per library of each county, for states with one to four counties.
small_states AS (
    SELECT state_code FROM l_counties GROUP BY state_code HAVING count(*) BETWEEN 1 AND 4
),
per_county AS (
    SELECT state_code, county_code, count(*) AS libraries, sum(state_licensed_databases) AS databases
    FROM l_libraries JOIN l_databases_counts USING (databases_count_id)
    GROUP BY ALL
)
SELECT county_code, state_code,
       CAST(databases // libraries AS BIGINT) AS average_state_licensed_databases_per_library_for_county
FROM per_county
SEMI JOIN l_counties USING (state_code, county_code)
SEMI JOIN small_states USING (state_code)
SEMI JOIN l_states USING (state_code)
ORDER BY 3, 2, 1
