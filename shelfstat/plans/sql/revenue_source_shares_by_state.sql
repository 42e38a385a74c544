WITH r AS (
    SELECT l.state_code, o.local_government_operating_revenue AS a, o.state_government_operating_revenue AS b,
           o.federal_government_operating_revenue AS c, o.other_operating_revenue AS d
    FROM l_libraries l JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id
    JOIN l_states s ON s.state_code = l.state_code)
SELECT state_code, CAST(count(*) AS BIGINT) AS libraries,
       CAST(sum(a + b + c + d) AS DECIMAL(38,0)) AS total_operating_revenue,
       CAST(sum(a) AS DOUBLE) / NULLIF(CAST(sum(a + b + c + d) AS DOUBLE), 0) AS local_share,
       CAST(sum(b) AS DOUBLE) / NULLIF(CAST(sum(a + b + c + d) AS DOUBLE), 0) AS state_share,
       CAST(sum(c) AS DOUBLE) / NULLIF(CAST(sum(a + b + c + d) AS DOUBLE), 0) AS federal_share,
       CAST(sum(d) AS DOUBLE) / NULLIF(CAST(sum(a + b + c + d) AS DOUBLE), 0) AS other_share
FROM r GROUP BY state_code
