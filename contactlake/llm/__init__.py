"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ``lang``) or of chat turns; ``jobs`` applies them to a
folder of tables.  Work is split by Spark partitions; tables that a later step
reads more than once are written to the folder in ``spark.checkpoint.dir``, so
a lost executor repeats only its own tasks.
"""
