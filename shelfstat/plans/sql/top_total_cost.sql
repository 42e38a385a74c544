SELECT l.library_name,
       CAST((o.local_government_operating_revenue + o.state_government_operating_revenue
             + o.federal_government_operating_revenue + o.other_operating_revenue
             + c.local_government_capital_revenue + c.state_government_capital_revenue
             + c.federal_government_capital_revenue + c.other_capital_revenue)
            - (e.salaries + e.benefits + x.print_collection_expenditures
               + x.digital_collection_expenditures + x.other_collection_expenditures)
            AS DECIMAL(38,0)) AS total_cost
FROM l_libraries l
JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id
JOIN l_capital_revenues c ON l.capital_revenue_id = c.capital_revenue_id
JOIN l_employee_expenditures e ON l.employee_expenditure_id = e.employee_expenditure_id
JOIN l_collection_expenditures x ON l.collection_expenditure_id = x.collection_expenditure_id
ORDER BY total_cost DESC, l.library_id
LIMIT 10
