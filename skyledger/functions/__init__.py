"""Column expressions composed from built-in Spark functions; none of them triggers a job."""
