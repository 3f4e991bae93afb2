"""The analytics jobs.  Each job is ``job(spark, root) -> DataFrame`` over the
tables under ``root``; reference SQL (DuckDB dialect) that states a job's
result sits beside it as a constant named ``<JOB>_SQL``.
"""
