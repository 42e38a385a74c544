SELECT 'staff_members_counts' AS measure, m.staff_members_count_id AS id, CAST(count(*) AS BIGINT) AS libraries
FROM l_staff_members_counts m JOIN l_libraries l ON l.staff_members_count_id = m.staff_members_count_id
GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'operating_revenues', m.operating_revenue_id, count(*)
FROM l_operating_revenues m JOIN l_libraries l ON l.operating_revenue_id = m.operating_revenue_id
GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'employee_expenditures', m.employee_expenditure_id, count(*)
FROM l_employee_expenditures m JOIN l_libraries l ON l.employee_expenditure_id = m.employee_expenditure_id
GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'collection_expenditures', m.collection_expenditure_id, count(*)
FROM l_collection_expenditures m JOIN l_libraries l ON l.collection_expenditure_id = m.collection_expenditure_id
GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'capital_revenues', m.capital_revenue_id, count(*)
FROM l_capital_revenues m JOIN l_libraries l ON l.capital_revenue_id = m.capital_revenue_id
GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'databases_counts', m.databases_count_id, count(*)
FROM l_databases_counts m JOIN l_libraries l ON l.databases_count_id = m.databases_count_id
GROUP BY 1, 2 HAVING count(*) >= 2
