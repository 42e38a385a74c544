SELECT l.state_code, CAST(count(*) AS BIGINT) AS libraries,
       CAST(sum(e.salaries + e.benefits) AS DECIMAL(38,0)) AS total_pay,
       CAST(sum(st.librarians + st.employees) AS DECIMAL(38,0)) AS total_staff,
       CAST(sum(e.salaries + e.benefits) AS DOUBLE)
           / NULLIF(CAST(sum(st.librarians + st.employees) AS DOUBLE), 0) AS pay_per_staff
FROM l_libraries l JOIN l_states s ON s.state_code = l.state_code
JOIN l_staff_members_counts st ON l.staff_members_count_id = st.staff_members_count_id
JOIN l_employee_expenditures e ON l.employee_expenditure_id = e.employee_expenditure_id
GROUP BY l.state_code
