SELECT * FROM l_libraries
