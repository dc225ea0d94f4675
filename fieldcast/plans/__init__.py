"""The registered jobs. Each takes a SparkSession and the folder holding the raw tables and
returns a DataFrame; jobs that land a table write it under the session's shared folder."""
