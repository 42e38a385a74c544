SELECT l.library_name,
       o.local_government_operating_revenue, o.state_government_operating_revenue,
       o.federal_government_operating_revenue, o.other_operating_revenue,
       CAST(o.local_government_operating_revenue + o.state_government_operating_revenue
            + o.federal_government_operating_revenue + o.other_operating_revenue AS DECIMAL(38,0))
           AS total_operating_revenue
FROM l_libraries l JOIN l_operating_revenues o ON l.operating_revenue_id = o.operating_revenue_id
ORDER BY total_operating_revenue DESC, l.library_id
