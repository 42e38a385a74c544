SELECT library_id, library_name FROM l_libraries
WHERE library_id = 'AG00000236' OR library_id = 'ZO00000339'
