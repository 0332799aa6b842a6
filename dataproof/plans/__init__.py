"""Jobs that apply operators to the platform's tables.

A job is a function `(spark, data_dir, ...) -> DataFrame` in a subpackage's `jobs` module. Jobs that
write tables take `out_dir`; rerunning with the same folder resumes or overwrites the previous run.

Jobs that can be expressed in SQL have a DuckDB reference query alongside them in `<job>.sql`,
written for clarity rather than scale. The tests compare each job's output with its reference query.
"""
