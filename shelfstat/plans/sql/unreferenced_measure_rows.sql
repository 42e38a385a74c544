SELECT 'staff_members_counts' AS measure, staff_members_count_id AS id FROM l_staff_members_counts m
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l WHERE l.staff_members_count_id = m.staff_members_count_id)
UNION ALL SELECT 'operating_revenues', operating_revenue_id FROM l_operating_revenues m
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l WHERE l.operating_revenue_id = m.operating_revenue_id)
UNION ALL SELECT 'employee_expenditures', employee_expenditure_id FROM l_employee_expenditures m
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l WHERE l.employee_expenditure_id = m.employee_expenditure_id)
UNION ALL SELECT 'collection_expenditures', collection_expenditure_id FROM l_collection_expenditures m
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l WHERE l.collection_expenditure_id = m.collection_expenditure_id)
UNION ALL SELECT 'capital_revenues', capital_revenue_id FROM l_capital_revenues m
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l WHERE l.capital_revenue_id = m.capital_revenue_id)
UNION ALL SELECT 'databases_counts', databases_count_id FROM l_databases_counts m
WHERE NOT EXISTS (SELECT 1 FROM l_libraries l WHERE l.databases_count_id = m.databases_count_id)
