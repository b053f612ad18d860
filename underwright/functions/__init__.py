"""Row-level rules as Spark SQL expressions.

Functions take and return SQL expression strings, so they are composable and work in ``selectExpr``, ``where`` and
``spark.sql``. Each expression is sent to the JVM in a single call, regardless of its size.
"""
