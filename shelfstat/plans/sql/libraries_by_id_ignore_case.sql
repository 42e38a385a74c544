SELECT library_id, library_name FROM l_libraries
WHERE lower(rtrim(library_id, ' ')) IN ('ag00000236', 'zo00000339')
