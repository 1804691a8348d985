"""Named queries over a directory of input tables. Each takes `(spark, data_dir)`.

Queries that also write files accept an `output_dir`, which defaults to a scratch directory.
`sql/` holds reference implementations in plain DuckDB SQL, which the tests compare against.
"""
