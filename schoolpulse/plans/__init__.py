"""Plans of the school-data jobs, each a function from tables to a DataFrame."""
