"""contactlake: contact-centre ETL on Spark.

Three feeds arrive as nested, drifting JSON:

* contact trace records (one document per version of a call, chat or task),
* quality evaluations (scored forms, resubmitted over time),
* conversation analyses (transcripts and sentiment per contact).

The library flattens each feed to a fixed warehouse schema, keeps the right
version of every key, merges batches into target tables with the feed's load
rule, and proves the result with reconciliation and data-quality checks.
Everything is expressed with DataFrames and built-in Spark SQL functions so
that Catalyst can prune columns, push filters and plan the shuffles.

Packages:

``functions``  column expressions (cleaning, timestamps, JSON, hashing, paths)
``operators``  DataFrame operators (flatten, dedupe, merge, checks, audit log)
``sources``    readers and writers (raw zone, partition pruning, tables)
``plans``      per-feed transformations built from the operators
``streaming``  Structured Streaming versions of the file and load jobs
``jobs``       runnable jobs: ``job(spark, root)`` over a folder of tables
"""

__version__ = "0.1.0"
