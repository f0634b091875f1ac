"""Complete jobs.  Each takes a session and the folder that holds the stored
tables (plus keyword settings) and returns the job's result as a DataFrame."""
