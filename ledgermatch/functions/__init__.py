"""Row-level rules, as Spark SQL expressions for `selectExpr`, `where` and `expr`."""
