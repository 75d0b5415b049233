"""Jobs and reports that run on a dataset directory: ``query(spark, data_dir) -> DataFrame``.

Queries never modify the dataset. Jobs that write output do so in a :class:`Sandbox`, and the query
returns what was written. A query's ``<NAME>_SQL`` constant is its reference implementation in plain
DuckDB SQL, not optimized for scale; the tests check that both produce the same result.
"""
