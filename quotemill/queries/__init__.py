"""Built-in jobs over a directory of input tables, each a function taking ``(spark, data_dir)``.

Jobs that write use a new warehouse under ``spark.checkpoint.dir`` and do not modify their input. Most have a
reference SQL implementation in ``sql/`` that the tests compare their results against.
"""
