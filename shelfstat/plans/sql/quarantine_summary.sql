WITH
st AS (SELECT *, CASE WHEN state_code IS NULL OR state_alpha_code IS NULL THEN 'null_cell'
                      WHEN length(state_alpha_code) > 100 THEN 'too_long' END AS reason FROM states),
co AS (SELECT *, CASE WHEN state_code IS NULL OR county_code IS NULL OR county_population IS NULL
                           OR county_name IS NULL THEN 'null_cell' END AS reason FROM counties),
li AS (SELECT *, CASE WHEN library_id IS NULL OR library_name IS NULL OR street_address IS NULL
                           OR city IS NULL OR zipcode IS NULL OR longitude IS NULL OR latitude IS NULL
                           OR state_code IS NULL OR county_code IS NULL THEN 'null_cell'
                      WHEN length(library_id) > 100 THEN 'too_long' END AS reason,
              CAST(longitude AS DECIMAL(18,0)) AS lo, CAST(latitude AS DECIMAL(18,0)) AS la FROM libraries),
sm AS (SELECT staff_members_count_id AS id,
              CASE WHEN staff_members_count_id IS NULL OR librarians IS NULL OR employees IS NULL THEN 'null_cell' END AS reason,
              to_json(struct_pack(a := CAST(librarians AS DECIMAL(18,0)), b := CAST(employees AS DECIMAL(18,0)))) AS r
       FROM staff_members_counts),
op AS (SELECT operating_revenue_id AS id,
              CASE WHEN operating_revenue_id IS NULL OR local_government_operating_revenue IS NULL
                        OR state_government_operating_revenue IS NULL OR federal_government_operating_revenue IS NULL
                        OR other_operating_revenue IS NULL THEN 'null_cell' END AS reason,
              to_json(struct_pack(a := CAST(local_government_operating_revenue AS DECIMAL(18,0)),
                                  b := CAST(state_government_operating_revenue AS DECIMAL(18,0)),
                                  c := CAST(federal_government_operating_revenue AS DECIMAL(18,0)),
                                  d := CAST(other_operating_revenue AS DECIMAL(18,0)))) AS r
       FROM operating_revenues),
ca AS (SELECT capital_revenue_id AS id,
              CASE WHEN capital_revenue_id IS NULL OR local_government_capital_revenue IS NULL
                        OR state_government_capital_revenue IS NULL OR federal_government_capital_revenue IS NULL
                        OR other_capital_revenue IS NULL THEN 'null_cell' END AS reason,
              to_json(struct_pack(a := CAST(local_government_capital_revenue AS DECIMAL(18,0)),
                                  b := CAST(state_government_capital_revenue AS DECIMAL(18,0)),
                                  c := CAST(federal_government_capital_revenue AS DECIMAL(18,0)),
                                  d := CAST(other_capital_revenue AS DECIMAL(18,0)))) AS r
       FROM capital_revenues),
ce AS (SELECT collection_expenditure_id AS id,
              CASE WHEN collection_expenditure_id IS NULL OR print_collection_expenditures IS NULL
                        OR digital_collection_expenditures IS NULL OR other_collection_expenditures IS NULL
                   THEN 'null_cell' END AS reason,
              to_json(struct_pack(a := CAST(print_collection_expenditures AS DECIMAL(18,0)),
                                  b := CAST(digital_collection_expenditures AS DECIMAL(18,0)),
                                  c := CAST(other_collection_expenditures AS DECIMAL(18,0)))) AS r
       FROM collection_expenditures),
dc AS (SELECT databases_count_id AS id,
              CASE WHEN databases_count_id IS NULL OR local_cooperative_agreements IS NULL
                        OR state_licensed_databases IS NULL THEN 'null_cell' END AS reason,
              to_json(struct_pack(a := local_cooperative_agreements, b := state_licensed_databases)) AS r
       FROM databases_counts),
ee AS (SELECT CAST(cells[1] AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS reason,
              to_json(struct_pack(
                  a := CASE WHEN full_row THEN CAST(cells[2] AS DECIMAL(18,0)) ELSE CAST(0 AS DECIMAL(18,0)) END,
                  b := CASE WHEN full_row THEN CAST(cells[3] AS DECIMAL(18,0)) ELSE CAST(0 AS DECIMAL(18,0)) END)) AS r
       FROM ee_parsed WHERE lone_id OR full_row),
sch AS (SELECT school_code AS id,
               CASE WHEN state_code IS NULL THEN 'unresolved_section'
                    WHEN school_code IS NULL THEN 'not_integer' END AS reason,
               to_json(struct_pack(a := school_name, b := state_code)) AS r
        FROM school_resolved),
keyed AS (
    SELECT 'states' AS t, reason, CAST(state_code AS VARCHAR) AS k, CAST(state_alpha_code AS VARCHAR) AS r FROM st
    UNION ALL SELECT 'counties', reason, CAST(state_code AS VARCHAR) || '|' || CAST(county_code AS VARCHAR),
                     CAST(to_json(struct_pack(a := county_population, b := county_name)) AS VARCHAR) FROM co
    UNION ALL SELECT 'libraries', reason, library_id,
                     CAST(to_json(struct_pack(a := library_name, b := street_address, c := city, d := zipcode, e := lo,
                                         f := la, g := state_code, h := county_code, i := staff_members_count_id,
                                         j := operating_revenue_id, k := employee_expenditure_id,
                                         l := collection_expenditure_id, m := capital_revenue_id,
                                         n := databases_count_id)) AS VARCHAR) FROM li
    UNION ALL SELECT 'staff_members_counts', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM sm
    UNION ALL SELECT 'operating_revenues', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM op
    UNION ALL SELECT 'capital_revenues', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM ca
    UNION ALL SELECT 'collection_expenditures', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM ce
    UNION ALL SELECT 'databases_counts', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM dc
    UNION ALL SELECT 'employee_expenditures', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM ee
    UNION ALL SELECT 'schools', reason, CAST(id AS VARCHAR), CAST(r AS VARCHAR) FROM sch),
flagged AS (
    SELECT t, CASE WHEN reason IS NOT NULL THEN reason
                   WHEN count(DISTINCT r) FILTER (WHERE reason IS NULL) OVER (PARTITION BY t, k) > 1
                   THEN 'conflicting_key' END AS reason
    FROM keyed),
bad AS (SELECT 'employee_expenditures' AS t, 'bad_line' AS reason FROM ee_parsed WHERE NOT (lone_id OR full_row))
SELECT t AS table_name, reason, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT * FROM flagged UNION ALL SELECT * FROM bad)
WHERE reason IS NOT NULL
GROUP BY t, reason
