"""Named queries that run each of the library's jobs and analyses on a dataset directory.

Each is a function `(spark, data_dir) -> DataFrame`, where `data_dir` follows the layout described
in `sources.dataset`. Jobs that write output use a new scratch directory and return the data read
back from it.

Most queries have a `.sql` file of the same name alongside them. It contains an independent
reference implementation in DuckDB SQL, which the tests compare the query's result against.
"""
