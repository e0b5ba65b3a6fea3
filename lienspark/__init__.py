"""lienspark: loan-level credit-risk analytics on Apache Spark.

The library reads the origination and monthly performance feeds of two
mortgage agencies, harmonises them into one typed loan table, labels loans
that ever seriously defaulted, cleans and rebalances the result, trains and
evaluates classifiers with Spark ML, and scores whole tables of applicants.

Packages:

* ``lienspark.functions``  column expressions (lenient readers, code maps, hashing)
* ``lienspark.sources``    feed readers, CSV and JDBC connectors, versioned tables, file ingest
* ``lienspark.operators``  DataFrame -> DataFrame building blocks
* ``lienspark.plans``      end-to-end jobs over a folder of tables
* ``lienspark.streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
