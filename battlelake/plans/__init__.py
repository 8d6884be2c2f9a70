"""Plans: the staging job and the analytics built on battle records.

Every plan is a pure ``DataFrame -> DataFrame`` function.  Each module also
offers ``run_*`` helpers taking ``(spark, tables_root)`` that read the staged
tables under ``tables_root`` and return the lazy result.
"""
