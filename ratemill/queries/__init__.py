"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job use a new warehouse under `spark.checkpoint.dir` and read their result from it, so the data
directory is never modified. Each module has a companion `<module>_sql` defining the expected results in DuckDB SQL.
"""

from datetime import UTC, date, datetime

# Default dates for a rate history ending on RUN_DATE. Every query that uses one accepts it as an argument.
RUN_DATE = date(2024, 3, 13)
PREVIOUS_RUN_DATE = date(2024, 3, 12)
LAST_BUILD = datetime(2024, 3, 1, tzinfo=UTC)
