"""Jobs that read a data directory, compose operators, write their outputs and return a result.

Every job is called as `job(spark, data_dir)`. Jobs that write output also take `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. No job modifies its input tables. The
`run_*` functions run the same logic on DataFrames from any source.

The `sql` directory has DuckDB reference queries for many of the jobs; the tests compare the results.
"""
