"""Standard jobs and reports for a web shop, each taking a Spark session and a folder of input tables.

The queries use fixed funnel steps and dates and run the library end to end on archived tables. Any
output goes to a new work folder that exists for the lifetime of the Spark application. Each module has
a companion ``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
