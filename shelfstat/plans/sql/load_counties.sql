SELECT * FROM l_counties
