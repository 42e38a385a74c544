SELECT state_code, county_code, CAST(count(*) AS BIGINT) AS libraries
FROM l_libraries GROUP BY state_code, county_code
