"""Column expressions shared by the operators. Everything here builds
``pyspark.sql.Column`` trees, so it runs inside whole-stage code generation."""
