SELECT l.library_name, l.street_address, l.city, l.zipcode, s.state_alpha_code, c.county_name,
       l.latitude, l.longitude
FROM l_libraries l
JOIN l_states s ON l.state_code = s.state_code
JOIN l_counties c ON l.state_code = c.state_code AND l.county_code = c.county_code
