"""Complete jobs: each takes (spark, folder of input tables) and returns a DataFrame.

The DuckDB statements beside the jobs state independently what each job must
return; the test suite runs both and compares them.
"""
