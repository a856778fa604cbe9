"""Batch jobs, with one package per sector.

Each module declares its tables and defines three kinds of function. *Transformations* map
DataFrames to a DataFrame. ``load_*`` functions provide a table to other jobs, either read from
storage or recomputed. *Jobs* take ``(spark, source_dir, **options)``, with the options of
``ledgerloom.run.Run``, update their output table and return it.
"""
