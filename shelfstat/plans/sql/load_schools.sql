SELECT * FROM l_schools
