"""End-to-end jobs over a folder of delivered tables.

Each job function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns its result as a DataFrame.  Jobs that store
results write under the session's checkpoint folder (see
:mod:`lienspark.sources.storage`).
"""
