SELECT 'states' AS table_name, 'state_code' AS column_name, CAST(count(*) FILTER (WHERE state_code IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS too_long_count FROM states
UNION ALL SELECT 'states', 'state_alpha_code', count(*) FILTER (WHERE state_alpha_code IS NULL), count(*) FILTER (WHERE length(state_alpha_code) > 100) FROM states
UNION ALL SELECT 'counties', 'state_code', count(*) FILTER (WHERE state_code IS NULL), NULL FROM counties
UNION ALL SELECT 'counties', 'county_code', count(*) FILTER (WHERE county_code IS NULL), NULL FROM counties
UNION ALL SELECT 'counties', 'county_population', count(*) FILTER (WHERE county_population IS NULL), NULL FROM counties
UNION ALL SELECT 'counties', 'county_name', count(*) FILTER (WHERE county_name IS NULL), NULL FROM counties
UNION ALL SELECT 'libraries', 'library_id', count(*) FILTER (WHERE library_id IS NULL), count(*) FILTER (WHERE length(library_id) > 100) FROM libraries
UNION ALL SELECT 'libraries', 'library_name', count(*) FILTER (WHERE library_name IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'street_address', count(*) FILTER (WHERE street_address IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'city', count(*) FILTER (WHERE city IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'zipcode', count(*) FILTER (WHERE zipcode IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'longitude', count(*) FILTER (WHERE longitude IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'latitude', count(*) FILTER (WHERE latitude IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'state_code', count(*) FILTER (WHERE state_code IS NULL), NULL FROM libraries
UNION ALL SELECT 'libraries', 'county_code', count(*) FILTER (WHERE county_code IS NULL), NULL FROM libraries
UNION ALL SELECT 'staff_members_counts', 'staff_members_count_id', count(*) FILTER (WHERE staff_members_count_id IS NULL), NULL FROM staff_members_counts
UNION ALL SELECT 'staff_members_counts', 'librarians', count(*) FILTER (WHERE librarians IS NULL), NULL FROM staff_members_counts
UNION ALL SELECT 'staff_members_counts', 'employees', count(*) FILTER (WHERE employees IS NULL), NULL FROM staff_members_counts
UNION ALL SELECT 'operating_revenues', 'operating_revenue_id', count(*) FILTER (WHERE operating_revenue_id IS NULL), NULL FROM operating_revenues
UNION ALL SELECT 'operating_revenues', 'local_government_operating_revenue', count(*) FILTER (WHERE local_government_operating_revenue IS NULL), NULL FROM operating_revenues
UNION ALL SELECT 'operating_revenues', 'state_government_operating_revenue', count(*) FILTER (WHERE state_government_operating_revenue IS NULL), NULL FROM operating_revenues
UNION ALL SELECT 'operating_revenues', 'federal_government_operating_revenue', count(*) FILTER (WHERE federal_government_operating_revenue IS NULL), NULL FROM operating_revenues
UNION ALL SELECT 'operating_revenues', 'other_operating_revenue', count(*) FILTER (WHERE other_operating_revenue IS NULL), NULL FROM operating_revenues
UNION ALL SELECT 'capital_revenues', 'capital_revenue_id', count(*) FILTER (WHERE capital_revenue_id IS NULL), NULL FROM capital_revenues
UNION ALL SELECT 'capital_revenues', 'local_government_capital_revenue', count(*) FILTER (WHERE local_government_capital_revenue IS NULL), NULL FROM capital_revenues
UNION ALL SELECT 'capital_revenues', 'state_government_capital_revenue', count(*) FILTER (WHERE state_government_capital_revenue IS NULL), NULL FROM capital_revenues
UNION ALL SELECT 'capital_revenues', 'federal_government_capital_revenue', count(*) FILTER (WHERE federal_government_capital_revenue IS NULL), NULL FROM capital_revenues
UNION ALL SELECT 'capital_revenues', 'other_capital_revenue', count(*) FILTER (WHERE other_capital_revenue IS NULL), NULL FROM capital_revenues
UNION ALL SELECT 'collection_expenditures', 'collection_expenditure_id', count(*) FILTER (WHERE collection_expenditure_id IS NULL), NULL FROM collection_expenditures
UNION ALL SELECT 'collection_expenditures', 'print_collection_expenditures', count(*) FILTER (WHERE print_collection_expenditures IS NULL), NULL FROM collection_expenditures
UNION ALL SELECT 'collection_expenditures', 'digital_collection_expenditures', count(*) FILTER (WHERE digital_collection_expenditures IS NULL), NULL FROM collection_expenditures
UNION ALL SELECT 'collection_expenditures', 'other_collection_expenditures', count(*) FILTER (WHERE other_collection_expenditures IS NULL), NULL FROM collection_expenditures
UNION ALL SELECT 'databases_counts', 'databases_count_id', count(*) FILTER (WHERE databases_count_id IS NULL), NULL FROM databases_counts
UNION ALL SELECT 'databases_counts', 'local_cooperative_agreements', count(*) FILTER (WHERE local_cooperative_agreements IS NULL), NULL FROM databases_counts
UNION ALL SELECT 'databases_counts', 'state_licensed_databases', count(*) FILTER (WHERE state_licensed_databases IS NULL), NULL FROM databases_counts
