SELECT l.library_name,
       c.print_collection_expenditures, c.digital_collection_expenditures, c.other_collection_expenditures,
       CAST(c.print_collection_expenditures + c.digital_collection_expenditures
            + c.other_collection_expenditures AS DECIMAL(38,0)) AS total_collection_expenditures
FROM l_libraries l JOIN l_collection_expenditures c ON l.collection_expenditure_id = c.collection_expenditure_id
ORDER BY total_collection_expenditures DESC, l.library_id
