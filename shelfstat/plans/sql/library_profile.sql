SELECT l.library_id, l.library_name, l.state_code, l.county_code, s.state_alpha_code,
       c.county_name, c.county_population, st.librarians, st.employees, e.salaries, e.benefits,
       CAST(o.local_government_operating_revenue + o.state_government_operating_revenue
            + o.federal_government_operating_revenue + o.other_operating_revenue AS DECIMAL(38,0))
           AS total_operating_revenue,
       CAST(k.local_government_capital_revenue + k.state_government_capital_revenue
            + k.federal_government_capital_revenue + k.other_capital_revenue AS DECIMAL(38,0))
           AS total_capital_revenue,
       CAST(x.print_collection_expenditures + x.digital_collection_expenditures
            + x.other_collection_expenditures AS DECIMAL(38,0)) AS total_collection_expenditures,
       CAST(d.local_cooperative_agreements AS BIGINT) + CAST(d.state_licensed_databases AS BIGINT)
           AS total_databases,
       CAST((o.local_government_operating_revenue + o.state_government_operating_revenue
             + o.federal_government_operating_revenue + o.other_operating_revenue
             + k.local_government_capital_revenue + k.state_government_capital_revenue
             + k.federal_government_capital_revenue + k.other_capital_revenue)
            - (e.salaries + e.benefits + x.print_collection_expenditures
               + x.digital_collection_expenditures + x.other_collection_expenditures) AS DECIMAL(38,0))
           AS total_cost
FROM l_libraries l
LEFT JOIN l_states s ON s.state_code = l.state_code
LEFT JOIN l_counties c ON c.state_code = l.state_code AND c.county_code = l.county_code
LEFT JOIN l_staff_members_counts st ON l.staff_members_count_id = st.staff_members_count_id
LEFT JOIN l_employee_expenditures e ON l.employee_expenditure_id = e.employee_expenditure_id
LEFT JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id
LEFT JOIN l_capital_revenues k ON l.capital_revenue_id = k.capital_revenue_id
LEFT JOIN l_collection_expenditures x ON l.collection_expenditure_id = x.collection_expenditure_id
LEFT JOIN l_databases_counts d ON l.databases_count_id = d.databases_count_id
