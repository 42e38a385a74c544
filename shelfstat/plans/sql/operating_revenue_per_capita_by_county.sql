SELECT c.state_code, c.county_code, c.county_population, CAST(count(*) AS BIGINT) AS libraries,
       CAST(sum(o.local_government_operating_revenue + o.state_government_operating_revenue
                + o.federal_government_operating_revenue + o.other_operating_revenue) AS DECIMAL(38,0))
           AS total_operating_revenue,
       CAST(sum(o.local_government_operating_revenue + o.state_government_operating_revenue
                + o.federal_government_operating_revenue + o.other_operating_revenue) AS DOUBLE)
           / NULLIF(CAST(c.county_population AS DOUBLE), 0) AS revenue_per_resident
FROM l_counties c JOIN l_states s ON s.state_code = c.state_code
JOIN l_libraries l ON l.state_code = c.state_code AND l.county_code = c.county_code
JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id
GROUP BY c.state_code, c.county_code, c.county_population
