"""Ready-to-run jobs that read input tables from a source, such as a directory.

Every public function in these modules takes `(spark, source)` and returns a DataFrame. Jobs that
write data also accept an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`.

Where a job can be expressed in plain SQL, it is followed by a constant holding an equivalent
DuckDB reference query. The query is written for clarity, not scale, and the tests compare the two.
"""
