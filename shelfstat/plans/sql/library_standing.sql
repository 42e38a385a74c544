WITH totals AS (
    SELECT library_id, state_code, 'total_operating_revenue' AS measure,
           local_government_operating_revenue::HUGEINT + state_government_operating_revenue
           + federal_government_operating_revenue + other_operating_revenue AS value
    FROM l_libraries JOIN l_operating_revenues USING (operating_revenue_id)
    UNION ALL
    SELECT library_id, state_code, 'total_capital_revenue',
           local_government_capital_revenue::HUGEINT + state_government_capital_revenue
           + federal_government_capital_revenue + other_capital_revenue
    FROM l_libraries JOIN l_capital_revenues USING (capital_revenue_id)
    UNION ALL
    SELECT library_id, state_code, 'total_collection_expenditures',
           print_collection_expenditures::HUGEINT + digital_collection_expenditures + other_collection_expenditures
    FROM l_libraries JOIN l_collection_expenditures USING (collection_expenditure_id)
    UNION ALL
    SELECT library_id, state_code, 'total_employee_expenditures', salaries::HUGEINT + benefits
    FROM l_libraries JOIN l_employee_expenditures USING (employee_expenditure_id)
    UNION ALL
    SELECT library_id, state_code, 'total_staff', librarians::HUGEINT + employees
    FROM l_libraries JOIN l_staff_members_counts USING (staff_members_count_id)
    UNION ALL
    SELECT library_id, state_code, 'total_databases', local_cooperative_agreements::HUGEINT + state_licensed_databases
    FROM l_libraries JOIN l_databases_counts USING (databases_count_id)
)
SELECT library_id, measure, value,
       100.0::DOUBLE * (rank() OVER (PARTITION BY measure, state_code ORDER BY value) - 1)
       / count(*) OVER (PARTITION BY measure, state_code) AS state_percent_below,
       100.0::DOUBLE * (rank() OVER (PARTITION BY measure ORDER BY value) - 1)
       / count(*) OVER (PARTITION BY measure) AS country_percent_below
FROM totals
