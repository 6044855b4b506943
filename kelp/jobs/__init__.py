"""Entry functions: one per job, each taking a session and the folder that
holds the log tables (``<folder>/<table>.parquet``) and returning the job's
result as a DataFrame."""
