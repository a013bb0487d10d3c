"""End-to-end jobs. Each takes a session and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a lazy DataFrame,
composed from the operators; jobs that write files or tables say so."""
