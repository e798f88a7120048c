"""Column expressions shared by the jobs.  All are built from Spark SQL
built-ins, so they stay inside whole-stage code generation."""
