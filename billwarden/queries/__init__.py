"""Job entry points taking ``(spark, data_dir)``, where ``data_dir`` holds the exported tables.

Jobs run in isolation: they write any output to a new folder under ``spark.checkpoint.dir``, never
call the OCR service, and record emails instead of sending them.

Companion ``*_sql`` modules define the expected results in DuckDB SQL for the tests.
"""
