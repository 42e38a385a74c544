SELECT * FROM l_staff_members_counts
