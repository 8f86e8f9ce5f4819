"""Ready-to-run queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

They apply the operators and jobs with fixed arguments to a snapshot of the logs, and write any output
table to a new directory in the shared scratch space. Each module has a companion `<module>_sql` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
