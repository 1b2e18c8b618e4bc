"""Column expressions shared by the operators.

All are built from native Spark SQL functions so they stay inside
whole-stage code generation; none evaluates Python per row.
"""
