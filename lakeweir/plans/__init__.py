"""The platform's built-in jobs and reports, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan applies the library's operators to the datasets in a data directory using this platform's settings. Any
tables it writes go to a new lake in the cluster's shared directory. A ``.sql`` file next to a plan is an
independent reference implementation in DuckDB SQL, and the tests compare the two results.
"""
