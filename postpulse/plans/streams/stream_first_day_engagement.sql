SELECT * FROM ($first_day_counts)
