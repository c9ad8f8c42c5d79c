"""Predefined jobs that run on a directory of input tables.

Each job takes `(spark, data_dir)` and returns its result. Jobs that write output accept an
`output_dir`, which defaults to a new directory in shared scratch space. Jobs that query a model
accept a `model`; by default, responses are looked up in the `replies` table.

The `*_sql` modules hold reference implementations in plain DuckDB SQL, which the tests compare
the job results against.
"""
