WITH v AS (
    SELECT 'staff_members_counts' AS table_name, 'librarians' AS column_name, CAST(librarians AS DECIMAL(38,0)) AS x FROM l_staff_members_counts
    UNION ALL SELECT 'staff_members_counts', 'employees', employees FROM l_staff_members_counts
    UNION ALL SELECT 'operating_revenues', 'local_government_operating_revenue', local_government_operating_revenue FROM l_operating_revenues
    UNION ALL SELECT 'operating_revenues', 'state_government_operating_revenue', state_government_operating_revenue FROM l_operating_revenues
    UNION ALL SELECT 'operating_revenues', 'federal_government_operating_revenue', federal_government_operating_revenue FROM l_operating_revenues
    UNION ALL SELECT 'operating_revenues', 'other_operating_revenue', other_operating_revenue FROM l_operating_revenues
    UNION ALL SELECT 'employee_expenditures', 'salaries', salaries FROM l_employee_expenditures
    UNION ALL SELECT 'employee_expenditures', 'benefits', benefits FROM l_employee_expenditures
    UNION ALL SELECT 'collection_expenditures', 'print_collection_expenditures', print_collection_expenditures FROM l_collection_expenditures
    UNION ALL SELECT 'collection_expenditures', 'digital_collection_expenditures', digital_collection_expenditures FROM l_collection_expenditures
    UNION ALL SELECT 'collection_expenditures', 'other_collection_expenditures', other_collection_expenditures FROM l_collection_expenditures
    UNION ALL SELECT 'capital_revenues', 'local_government_capital_revenue', local_government_capital_revenue FROM l_capital_revenues
    UNION ALL SELECT 'capital_revenues', 'state_government_capital_revenue', state_government_capital_revenue FROM l_capital_revenues
    UNION ALL SELECT 'capital_revenues', 'federal_government_capital_revenue', federal_government_capital_revenue FROM l_capital_revenues
    UNION ALL SELECT 'capital_revenues', 'other_capital_revenue', other_capital_revenue FROM l_capital_revenues
    UNION ALL SELECT 'databases_counts', 'local_cooperative_agreements', local_cooperative_agreements FROM l_databases_counts
    UNION ALL SELECT 'databases_counts', 'state_licensed_databases', state_licensed_databases FROM l_databases_counts)
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE x < 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE x = 0) AS BIGINT) AS zeros,
       CAST(min(x) AS DECIMAL(38,0)) AS min_value, CAST(max(x) AS DECIMAL(38,0)) AS max_value,
       CAST(sum(x) AS DECIMAL(38,0)) AS sum_value
FROM v GROUP BY table_name, column_name
