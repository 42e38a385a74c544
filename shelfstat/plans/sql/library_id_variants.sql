SELECT upper(regexp_replace(library_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS normalized_id,
       list_sort(list(library_id)) AS ids, CAST(count(*) AS BIGINT) AS variants
FROM l_libraries GROUP BY 1 HAVING count(*) >= 2
