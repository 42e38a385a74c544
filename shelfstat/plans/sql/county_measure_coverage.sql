SELECT c.state_code, c.county_code, c.county_name, CAST(count(*) AS BIGINT) AS libraries,
       CAST(count(*) FILTER (WHERE s.staff_members_count_id IS NULL) AS BIGINT) AS missing_staff_members_counts,
       CAST(count(*) FILTER (WHERE o.operating_revenue_id IS NULL) AS BIGINT) AS missing_operating_revenues,
       CAST(count(*) FILTER (WHERE e.employee_expenditure_id IS NULL) AS BIGINT) AS missing_employee_expenditures,
       CAST(count(*) FILTER (WHERE x.collection_expenditure_id IS NULL) AS BIGINT) AS missing_collection_expenditures,
       CAST(count(*) FILTER (WHERE k.capital_revenue_id IS NULL) AS BIGINT) AS missing_capital_revenues,
       CAST(count(*) FILTER (WHERE d.databases_count_id IS NULL) AS BIGINT) AS missing_databases_counts
FROM l_counties c
JOIN l_states st ON st.state_code = c.state_code
JOIN l_libraries l ON l.state_code = c.state_code AND l.county_code = c.county_code
LEFT JOIN l_staff_members_counts s ON s.staff_members_count_id = l.staff_members_count_id
LEFT JOIN l_operating_revenues o ON o.operating_revenue_id = l.operating_revenue_id
LEFT JOIN l_employee_expenditures e ON e.employee_expenditure_id = l.employee_expenditure_id
LEFT JOIN l_collection_expenditures x ON x.collection_expenditure_id = l.collection_expenditure_id
LEFT JOIN l_capital_revenues k ON k.capital_revenue_id = l.capital_revenue_id
LEFT JOIN l_databases_counts d ON d.databases_count_id = l.databases_count_id
GROUP BY c.state_code, c.county_code, c.county_name
