"""Built-in jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that persist results also take `output_dir` and write named tables under it. It defaults to a
temporary directory under `spark.checkpoint.dir` that lasts for the lifetime of the application.

The .sql files next to the jobs are single-node reference implementations of the same results; see
`postpulse.plans.definitions`.
"""
