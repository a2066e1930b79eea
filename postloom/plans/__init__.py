"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Most jobs have an accompanying `.sql` file with the equivalent query in
plain SQL; see `statements`.
"""
