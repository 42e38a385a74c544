SELECT 'schools' AS child_table, 'state_code' AS reference, CAST(school_code AS VARCHAR) AS child_key,
       CAST(state_code AS VARCHAR) AS missing_value
FROM l_schools sc WHERE state_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l_states s WHERE s.state_code = sc.state_code)
UNION ALL
SELECT 'counties', 'state_code', CAST(state_code AS VARCHAR) || '|' || CAST(county_code AS VARCHAR),
       CAST(state_code AS VARCHAR)
FROM l_counties c WHERE NOT EXISTS (SELECT 1 FROM l_states s WHERE s.state_code = c.state_code)
UNION ALL
SELECT 'libraries', 'state_code|county_code', library_id,
       CAST(state_code AS VARCHAR) || '|' || CAST(county_code AS VARCHAR)
FROM l_libraries l WHERE NOT EXISTS (
    SELECT 1 FROM l_counties c WHERE c.state_code = l.state_code AND c.county_code = l.county_code)
UNION ALL
SELECT 'libraries', 'staff_members_count_id', library_id, CAST(staff_members_count_id AS VARCHAR)
FROM l_libraries l WHERE staff_members_count_id IS NOT NULL
  AND staff_members_count_id NOT IN (SELECT staff_members_count_id FROM l_staff_members_counts)
UNION ALL
SELECT 'libraries', 'operating_revenue_id', library_id, CAST(operating_revenue_id AS VARCHAR)
FROM l_libraries l WHERE operating_revenue_id IS NOT NULL
  AND operating_revenue_id NOT IN (SELECT operating_revenue_id FROM l_operating_revenues)
UNION ALL
SELECT 'libraries', 'employee_expenditure_id', library_id, CAST(employee_expenditure_id AS VARCHAR)
FROM l_libraries l WHERE employee_expenditure_id IS NOT NULL
  AND employee_expenditure_id NOT IN (SELECT employee_expenditure_id FROM l_employee_expenditures)
UNION ALL
SELECT 'libraries', 'collection_expenditure_id', library_id, CAST(collection_expenditure_id AS VARCHAR)
FROM l_libraries l WHERE collection_expenditure_id IS NOT NULL
  AND collection_expenditure_id NOT IN (SELECT collection_expenditure_id FROM l_collection_expenditures)
UNION ALL
SELECT 'libraries', 'capital_revenue_id', library_id, CAST(capital_revenue_id AS VARCHAR)
FROM l_libraries l WHERE capital_revenue_id IS NOT NULL
  AND capital_revenue_id NOT IN (SELECT capital_revenue_id FROM l_capital_revenues)
UNION ALL
SELECT 'libraries', 'databases_count_id', library_id, CAST(databases_count_id AS VARCHAR)
FROM l_libraries l WHERE databases_count_id IS NOT NULL
  AND databases_count_id NOT IN (SELECT databases_count_id FROM l_databases_counts)
