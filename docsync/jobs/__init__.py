"""Ready-to-run jobs for the film catalog.

Every job takes a SparkSession and `source_dir`, the source table directory, and returns a flat
DataFrame. Jobs that write output also take `output_dir`, the warehouse location, which defaults to
a new directory under `spark.checkpoint.dir`.
"""
