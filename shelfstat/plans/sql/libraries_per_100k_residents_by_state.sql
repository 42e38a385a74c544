WITH pop AS (SELECT state_code, CAST(sum(county_population) AS BIGINT) AS state_population
             FROM l_counties GROUP BY state_code),
     libs AS (SELECT state_code, count(*) AS n FROM l_libraries GROUP BY state_code)
SELECT s.state_code, CAST(coalesce(libs.n, 0) AS BIGINT) AS libraries, pop.state_population,
       CAST(100000 * coalesce(libs.n, 0) AS DOUBLE) / NULLIF(CAST(pop.state_population AS DOUBLE), 0)
           AS libraries_per_100k_residents
FROM l_states s JOIN pop ON pop.state_code = s.state_code
LEFT JOIN libs ON libs.state_code = s.state_code
