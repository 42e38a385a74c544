WITH gc AS (SELECT c.state_code, c.county_code FROM l_counties c JOIN l_states s ON s.state_code = c.state_code),
     codes AS (SELECT county_code, count(*) AS states FROM gc GROUP BY county_code HAVING count(*) >= 2)
SELECT codes.county_code, CAST(codes.states AS BIGINT) AS states,
       CAST((SELECT count(*) FROM gc JOIN l_libraries l ON l.county_code = gc.county_code
             WHERE gc.county_code = codes.county_code) AS BIGINT) AS pairs,
       CAST((SELECT count(*) FROM gc JOIN l_libraries l ON l.county_code = gc.county_code
                                        AND l.state_code = gc.state_code
             WHERE gc.county_code = codes.county_code) AS BIGINT) AS matched_pairs
FROM codes
