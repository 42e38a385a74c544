WITH k AS (
    SELECT 'staff_members_count_id' AS measure, staff_members_count_id AS key,
           staff_members_count_id IN (SELECT staff_members_count_id FROM l_staff_members_counts) AS hit FROM l_libraries
    UNION ALL SELECT 'operating_revenue_id', operating_revenue_id,
           operating_revenue_id IN (SELECT operating_revenue_id FROM l_operating_revenues) FROM l_libraries
    UNION ALL SELECT 'employee_expenditure_id', employee_expenditure_id,
           employee_expenditure_id IN (SELECT employee_expenditure_id FROM l_employee_expenditures) FROM l_libraries
    UNION ALL SELECT 'collection_expenditure_id', collection_expenditure_id,
           collection_expenditure_id IN (SELECT collection_expenditure_id FROM l_collection_expenditures) FROM l_libraries
    UNION ALL SELECT 'capital_revenue_id', capital_revenue_id,
           capital_revenue_id IN (SELECT capital_revenue_id FROM l_capital_revenues) FROM l_libraries
    UNION ALL SELECT 'databases_count_id', databases_count_id,
           databases_count_id IN (SELECT databases_count_id FROM l_databases_counts) FROM l_libraries)
SELECT measure,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE key IS NOT NULL AND NOT hit) AS BIGINT) AS unmatched_keys,
       CAST(count(*) FILTER (WHERE key IS NOT NULL AND hit) AS BIGINT) AS matched
FROM k GROUP BY measure
