SELECT * FROM l_collection_expenditures
