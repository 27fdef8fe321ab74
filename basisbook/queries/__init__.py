"""Jobs and reports exposed as functions that take `(spark, location)` and return a DataFrame.

`location` is a store or a folder of `<table>.parquet` files, and is treated as read-only: a query
that runs a job uses a temporary branch and returns the job's output. Amounts are returned as
doubles, except when the result is the ledger itself.
"""
