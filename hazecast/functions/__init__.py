"""Row-level Spark SQL expression builders.

Each function takes column names or SQL expression strings and returns a SQL string for ``selectExpr``, ``where`` or
``F.expr``. This sends wide projections to the JVM in one call and keeps them within whole-stage code generation.
"""
