WITH lm AS (
    SELECT l.state_code, l.county_code,
           o.local_government_operating_revenue + o.state_government_operating_revenue
             + o.federal_government_operating_revenue + o.other_operating_revenue AS op,
           e.salaries + e.benefits AS pay,
           st.librarians + st.employees AS staff
    FROM l_libraries l
    LEFT JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id
    LEFT JOIN l_employee_expenditures e ON l.employee_expenditure_id = e.employee_expenditure_id
    LEFT JOIN l_staff_members_counts st ON l.staff_members_count_id = st.staff_members_count_id)
SELECT c.state_code, c.county_code, c.county_name, c.county_population,
       CAST(count(lm.state_code) AS BIGINT) AS libraries,
       CAST(sum(lm.op) AS DECIMAL(38,0)) AS total_operating_revenue,
       CAST(sum(lm.pay) AS DECIMAL(38,0)) AS total_employee_expenditures,
       CAST(sum(lm.staff) AS DECIMAL(38,0)) AS total_staff
FROM l_counties c JOIN l_states s ON s.state_code = c.state_code
LEFT JOIN lm ON lm.state_code = c.state_code AND lm.county_code = c.county_code
GROUP BY c.state_code, c.county_code, c.county_name, c.county_population
