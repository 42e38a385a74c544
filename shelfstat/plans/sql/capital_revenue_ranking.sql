SELECT l.library_name,
       c.local_government_capital_revenue, c.state_government_capital_revenue,
       c.federal_government_capital_revenue, c.other_capital_revenue,
       CAST(c.local_government_capital_revenue + c.state_government_capital_revenue
            + c.federal_government_capital_revenue + c.other_capital_revenue AS DECIMAL(38,0))
           AS total_capital_revenue
FROM l_libraries l JOIN l_capital_revenues c ON l.capital_revenue_id = c.capital_revenue_id
ORDER BY total_capital_revenue DESC, l.library_id
