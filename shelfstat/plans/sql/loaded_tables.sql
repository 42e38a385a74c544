-- The ten typed tables as loading defines them, written directly over the raw
-- inputs (registered under their input names). Used as CTEs by the report SQL.
l_states AS (
    SELECT state_code, state_alpha_code
    FROM (SELECT DISTINCT state_code, state_alpha_code FROM states
          WHERE state_code IS NOT NULL AND state_alpha_code IS NOT NULL
            AND length(state_alpha_code) <= 100)
    QUALIFY count(*) OVER (PARTITION BY state_code) = 1
),
l_counties AS (
    SELECT state_code, county_code, county_population, county_name
    FROM (SELECT DISTINCT state_code, county_code, county_population, county_name FROM counties
          WHERE state_code IS NOT NULL AND county_code IS NOT NULL
            AND county_population IS NOT NULL AND county_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY state_code, county_code) = 1
),
l_staff_members_counts AS (
    SELECT * FROM (
        SELECT DISTINCT staff_members_count_id,
               CAST(librarians AS DECIMAL(18,0)) AS librarians,
               CAST(employees AS DECIMAL(18,0)) AS employees
        FROM staff_members_counts
        WHERE staff_members_count_id IS NOT NULL AND librarians IS NOT NULL AND employees IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY staff_members_count_id) = 1
),
l_operating_revenues AS (
    SELECT * FROM (
        SELECT DISTINCT operating_revenue_id,
               CAST(local_government_operating_revenue AS DECIMAL(18,0)) AS local_government_operating_revenue,
               CAST(state_government_operating_revenue AS DECIMAL(18,0)) AS state_government_operating_revenue,
               CAST(federal_government_operating_revenue AS DECIMAL(18,0)) AS federal_government_operating_revenue,
               CAST(other_operating_revenue AS DECIMAL(18,0)) AS other_operating_revenue
        FROM operating_revenues
        WHERE operating_revenue_id IS NOT NULL
          AND local_government_operating_revenue IS NOT NULL
          AND state_government_operating_revenue IS NOT NULL
          AND federal_government_operating_revenue IS NOT NULL
          AND other_operating_revenue IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY operating_revenue_id) = 1
),
l_capital_revenues AS (
    SELECT * FROM (
        SELECT DISTINCT capital_revenue_id,
               CAST(local_government_capital_revenue AS DECIMAL(18,0)) AS local_government_capital_revenue,
               CAST(state_government_capital_revenue AS DECIMAL(18,0)) AS state_government_capital_revenue,
               CAST(federal_government_capital_revenue AS DECIMAL(18,0)) AS federal_government_capital_revenue,
               CAST(other_capital_revenue AS DECIMAL(18,0)) AS other_capital_revenue
        FROM capital_revenues
        WHERE capital_revenue_id IS NOT NULL
          AND local_government_capital_revenue IS NOT NULL
          AND state_government_capital_revenue IS NOT NULL
          AND federal_government_capital_revenue IS NOT NULL
          AND other_capital_revenue IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY capital_revenue_id) = 1
),
l_collection_expenditures AS (
    SELECT * FROM (
        SELECT DISTINCT collection_expenditure_id,
               CAST(print_collection_expenditures AS DECIMAL(18,0)) AS print_collection_expenditures,
               CAST(digital_collection_expenditures AS DECIMAL(18,0)) AS digital_collection_expenditures,
               CAST(other_collection_expenditures AS DECIMAL(18,0)) AS other_collection_expenditures
        FROM collection_expenditures
        WHERE collection_expenditure_id IS NOT NULL
          AND print_collection_expenditures IS NOT NULL
          AND digital_collection_expenditures IS NOT NULL
          AND other_collection_expenditures IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY collection_expenditure_id) = 1
),
l_databases_counts AS (
    SELECT * FROM (
        SELECT DISTINCT databases_count_id, local_cooperative_agreements, state_licensed_databases
        FROM databases_counts
        WHERE databases_count_id IS NOT NULL AND local_cooperative_agreements IS NOT NULL
          AND state_licensed_databases IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY databases_count_id) = 1
),
ee_cells AS (
    SELECT source_file, line_no, line,
           regexp_split_to_array(
               regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '[ \t\r\f\v]+') AS cells
    FROM employee_expenditure_lines
    WHERE line_no <> 1
),
ee_parsed AS (
    SELECT *,
           len(cells) = 1
             AND regexp_full_match(cells[1], '[+-]?[0-9]+') AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL
             AS lone_id,
           len(cells) >= 3
             AND regexp_full_match(cells[1], '[+-]?[0-9]+') AND TRY_CAST(cells[1] AS BIGINT) IS NOT NULL
             AND regexp_full_match(cells[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(cells[2] AS DECIMAL(18,0)) IS NOT NULL
             AND regexp_full_match(cells[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(cells[3] AS DECIMAL(18,0)) IS NOT NULL
             AS full_row
    FROM ee_cells
),
ee_rows AS (
    SELECT DISTINCT
           CAST(cells[1] AS BIGINT) AS employee_expenditure_id,
           CASE WHEN full_row THEN CAST(cells[2] AS DECIMAL(18,0)) ELSE CAST(0 AS DECIMAL(18,0)) END AS salaries,
           CASE WHEN full_row THEN CAST(cells[3] AS DECIMAL(18,0)) ELSE CAST(0 AS DECIMAL(18,0)) END AS benefits
    FROM ee_parsed
    WHERE lone_id OR full_row
),
l_employee_expenditures AS (
    SELECT * FROM ee_rows
    QUALIFY count(*) OVER (PARTITION BY employee_expenditure_id) = 1
),
lib_clean AS (
    SELECT DISTINCT library_id, library_name, street_address, city, zipcode,
           CAST(longitude AS DECIMAL(18,0)) AS longitude,
           CAST(latitude AS DECIMAL(18,0)) AS latitude,
           state_code, county_code,
           staff_members_count_id, operating_revenue_id, employee_expenditure_id,
           collection_expenditure_id, capital_revenue_id, databases_count_id
    FROM libraries
    WHERE library_id IS NOT NULL AND library_name IS NOT NULL AND street_address IS NOT NULL
      AND city IS NOT NULL AND zipcode IS NOT NULL AND longitude IS NOT NULL
      AND latitude IS NOT NULL AND state_code IS NOT NULL AND county_code IS NOT NULL
      AND length(library_id) <= 100
),
l_libraries AS (
    SELECT * FROM lib_clean
    QUALIFY count(*) OVER (PARTITION BY library_id) = 1
),
school_text AS (
    SELECT source_file, line_no,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM school_lines
    WHERE line_no <> 1
),
school_tagged AS (
    SELECT source_file, line_no, text,
           NOT contains(text, chr(9)) AS is_heading,
           last_value(CASE WHEN NOT contains(text, chr(9)) THEN text END IGNORE NULLS) OVER (
               PARTITION BY source_file ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
    FROM school_text
),
name_lookup AS (
    SELECT n.name_key, n.abbreviation, s.state_code
    FROM (SELECT upper(state_name) AS name_key, arg_max(abbreviation, line_no) AS abbreviation
          FROM state_names GROUP BY upper(state_name)) n
    LEFT JOIN l_states s ON s.state_alpha_code = n.abbreviation
),
school_resolved AS (
    SELECT t.source_file, t.line_no, t.section, k.state_code,
           CASE WHEN regexp_full_match(str_split(t.text, chr(9))[1], '[+-]?[0-9]+')
                THEN TRY_CAST(str_split(t.text, chr(9))[1] AS BIGINT) END AS school_code,
           str_split(t.text, chr(9))[2] AS school_name
    FROM school_tagged t
    LEFT JOIN name_lookup k ON k.name_key = t.section
    WHERE NOT t.is_heading
),
school_rows AS (
    SELECT DISTINCT school_code, school_name, state_code
    FROM school_resolved
    WHERE state_code IS NOT NULL AND school_code IS NOT NULL
),
l_schools AS (
    SELECT * FROM school_rows
    QUALIFY count(*) OVER (PARTITION BY school_code) = 1
)
