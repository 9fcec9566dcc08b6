"""Spark SQL expression builders.

Each builder takes and returns SQL strings for use with ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. Feature tables have hundreds of columns, and a SQL string needs
one JVM call per column, whereas a ``Column`` tree needs many calls per node.
"""
