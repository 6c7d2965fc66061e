"""The catalog database, and the jobs that load, maintain and read its tables."""
