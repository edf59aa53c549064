"""End-to-end jobs that run on a directory of input tables.

Each plan takes a SparkSession and the input directory and returns a DataFrame. Plans that write
tables, reports or models also accept `out_dir`, which defaults to a scratch directory under
`spark.checkpoint.dir`. If a plan can be expressed in plain SQL, `sql/` contains the equivalent
query under the plan's name, and the tests compare the two results.
"""
