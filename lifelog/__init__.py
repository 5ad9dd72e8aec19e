"""lifelog: mood-journal and sleep-tracker analytics on Spark.

Journal backups and saved sleep-tracker downloads of many people are cleaned
into typed tables and reported on with DataFrame functions and SQL views.
Every table is keyed by ``owner_id``; journal ids are unique only within an
owner, so every join, grouping and window includes it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
