SELECT * FROM l_employee_expenditures
