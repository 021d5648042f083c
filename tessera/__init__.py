"""tessera: batch analytics jobs written as Spark DataFrame plans.

The package is organised by layer:

* ``tessera.functions`` -- Column -> Column expressions (parsing, cleaning, HTML cell text).
* ``tessera.operators`` -- DataFrame -> DataFrame building blocks (top-n, profiling, row index).
* ``tessera.sources``   -- reading the raw tables and writing results (CSV, JSON, Parquet, versioned tables).
* ``tessera.plans``     -- the jobs themselves, one function per report, each taking
  ``(spark, tables_dir)`` and returning a lazy DataFrame.
* ``tessera.streaming`` -- incremental versions of jobs that keep their progress in a checkpoint.
"""

__version__ = "0.1.0"
