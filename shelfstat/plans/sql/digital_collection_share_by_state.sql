WITH r AS (
    SELECT l.state_code, x.print_collection_expenditures AS a, x.digital_collection_expenditures AS b,
           x.other_collection_expenditures AS c
    FROM l_libraries l JOIN l_collection_expenditures x ON l.collection_expenditure_id = x.collection_expenditure_id
    JOIN l_states s ON s.state_code = l.state_code)
SELECT state_code, CAST(count(*) AS BIGINT) AS libraries,
       CAST(sum(a + b + c) AS DECIMAL(38,0)) AS total_collection_expenditures,
       CAST(sum(a) AS DOUBLE) / NULLIF(CAST(sum(a + b + c) AS DOUBLE), 0) AS print_share,
       CAST(sum(b) AS DOUBLE) / NULLIF(CAST(sum(a + b + c) AS DOUBLE), 0) AS digital_share,
       CAST(sum(c) AS DOUBLE) / NULLIF(CAST(sum(a + b + c) AS DOUBLE), 0) AS other_share
FROM r GROUP BY state_code
