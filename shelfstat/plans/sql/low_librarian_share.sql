WITH -- Each library's share first, then the mean of a county, rounded so that exactly 15 counts as 15.
shares AS (
    SELECT state_code, county_code, 100.0::DOUBLE * librarians / (librarians + employees) AS share
    FROM l_libraries JOIN l_staff_members_counts USING (staff_members_count_id)
    WHERE librarians + employees > 0
),
means AS (SELECT state_code, county_code, round(avg(share), 10) AS mean FROM shares GROUP BY ALL)
SELECT county_code, state_code,
       format('{:,.2f}', round(mean, 2)) AS average_percentage_of_librarians_in_library_staff_for_county
FROM means
SEMI JOIN l_counties USING (state_code, county_code)
SEMI JOIN l_states USING (state_code)
WHERE mean < 15
ORDER BY mean, state_code, county_code
