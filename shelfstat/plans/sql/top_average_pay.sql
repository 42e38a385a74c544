SELECT l.library_name,
       CAST(e.salaries + e.benefits AS DOUBLE)
           / NULLIF(CAST(s.librarians + s.employees AS DOUBLE), 0) AS average_pay
FROM l_libraries l
JOIN l_staff_members_counts s ON l.staff_members_count_id = s.staff_members_count_id
JOIN l_employee_expenditures e ON l.employee_expenditure_id = e.employee_expenditure_id
ORDER BY average_pay DESC NULLS LAST, l.library_id
LIMIT 10
