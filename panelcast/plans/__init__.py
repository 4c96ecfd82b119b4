"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that write tables take an `out_dir`, and jobs that depend on study settings take a `study`.
Each package defines its jobs in `jobs.py`, alongside equivalent queries in plain SQL.
"""
