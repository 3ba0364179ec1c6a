"""All jobs and reports, exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the input tables (see `jobtide.sources.tables`) and is never modified. Queries
that write output use a new folder under `spark.checkpoint.dir` and return the data read back from it.
The `sql` folder contains equivalent DuckDB SQL for the queries; the tests compare their results.
"""
