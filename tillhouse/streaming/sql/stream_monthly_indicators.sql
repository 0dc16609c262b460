SELECT * EXCLUDE year_month FROM {monthly_evolution}
