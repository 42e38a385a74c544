SELECT * FROM l_operating_revenues
