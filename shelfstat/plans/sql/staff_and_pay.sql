SELECT l.library_name, s.librarians, s.employees,
       CAST(s.librarians + s.employees AS DECIMAL(38,0)) AS total_staff,
       e.salaries, e.benefits,
       CAST(e.salaries + e.benefits AS DECIMAL(38,0)) AS total_employee_expenditures
FROM l_libraries l
JOIN l_staff_members_counts s ON l.staff_members_count_id = s.staff_members_count_id
JOIN l_employee_expenditures e ON l.employee_expenditure_id = e.employee_expenditure_id
ORDER BY total_staff DESC, total_employee_expenditures DESC, l.library_id
