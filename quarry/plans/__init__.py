"""The jobs, grouped by domain.

Each module offers DataFrame-to-DataFrame functions (the reusable logic) and,
for each job, a ``<name>_job(spark, base_dir)`` function that reads the tables
it needs from a data folder and returns the result as a lazy DataFrame.
"""
