"""Jobs: each reads the tables in a folder and returns one result as a DataFrame."""
