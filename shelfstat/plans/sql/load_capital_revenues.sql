SELECT * FROM l_capital_revenues
