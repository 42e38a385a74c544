WITH
all_text AS (
    SELECT source_file, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM school_lines),
all_tagged AS (
    SELECT source_file, line_no, text, NOT contains(text, chr(9)) AS is_heading,
           last_value(CASE WHEN NOT contains(text, chr(9)) THEN text END IGNORE NULLS) OVER (
               PARTITION BY source_file ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
    FROM all_text),
all_resolved AS (
    SELECT k.state_code,
           CASE WHEN regexp_full_match(str_split(t.text, chr(9))[1], '[+-]?[0-9]+')
                THEN TRY_CAST(str_split(t.text, chr(9))[1] AS BIGINT) END AS school_code,
           str_split(t.text, chr(9))[2] AS school_name
    FROM all_tagged t LEFT JOIN name_lookup k ON k.name_key = t.section
    WHERE NOT t.is_heading),
all_rows AS (
    SELECT DISTINCT school_code, school_name, state_code FROM all_resolved
    WHERE state_code IS NOT NULL AND school_code IS NOT NULL)
SELECT * FROM all_rows QUALIFY count(*) OVER (PARTITION BY school_code) = 1
