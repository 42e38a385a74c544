WITH r AS (
    SELECT l.state_code, l.library_id, l.library_name,
           CAST(o.local_government_operating_revenue + o.state_government_operating_revenue
                + o.federal_government_operating_revenue + o.other_operating_revenue AS DECIMAL(38,0))
               AS total_operating_revenue
    FROM l_libraries l JOIN l_states s ON s.state_code = l.state_code
    JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id)
SELECT state_code, library_id, library_name, total_operating_revenue, CAST(1000000.0 AS DOUBLE) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY state_code
        ORDER BY abs(total_operating_revenue - 1000000.0), total_operating_revenue DESC, library_id) AS rk
      FROM r)
WHERE rk = 1
