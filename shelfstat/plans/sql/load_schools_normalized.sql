WITH
norm_states AS (
    SELECT upper(regexp_replace(state_alpha_code, '[^\p{L}\p{N}]', '', 'g')) AS abbr, min(state_code) AS state_code
    FROM l_states GROUP BY 1),
norm_lookup AS (
    SELECT n.name_key, s.state_code
    FROM (SELECT upper(regexp_replace(state_name, '[^\p{L}\p{N}]', '', 'g')) AS name_key,
                 arg_max(abbreviation, line_no) AS abbreviation
          FROM state_names GROUP BY 1) n
    LEFT JOIN norm_states s ON s.abbr = upper(regexp_replace(n.abbreviation, '[^\p{L}\p{N}]', '', 'g'))),
norm_resolved AS (
    SELECT k.state_code,
           CASE WHEN regexp_full_match(str_split(t.text, chr(9))[1], '[+-]?[0-9]+')
                THEN TRY_CAST(str_split(t.text, chr(9))[1] AS BIGINT) END AS school_code,
           str_split(t.text, chr(9))[2] AS school_name
    FROM school_tagged t
    LEFT JOIN norm_lookup k ON k.name_key = upper(regexp_replace(t.section, '[^\p{L}\p{N}]', '', 'g'))
    WHERE NOT t.is_heading),
norm_rows AS (
    SELECT DISTINCT school_code, school_name, state_code FROM norm_resolved
    WHERE state_code IS NOT NULL AND school_code IS NOT NULL)
SELECT * FROM norm_rows QUALIFY count(*) OVER (PARTITION BY school_code) = 1
