"""Run ad hoc SQL against warehouse tables by name."""

from threading import Lock

from pyspark.sql import DataFrame

from tunehouse.schema import ALL_TABLES
from tunehouse.storage import Warehouse

# Example query. Dimension keys are not unique, so it deduplicates before joining to avoid fan-out.
ARTIST_OVERVIEW_SQL = """
WITH plays AS (
    SELECT artist_id,
           count(*) AS plays,
           count(weekend.start_time) AS weekend_plays,
           count(DISTINCT payers.user_id) AS paying_listeners
    FROM songplay
    LEFT JOIN (SELECT DISTINCT start_time FROM time WHERE weekday IN (0, 6)) AS weekend
        ON weekend.start_time = songplay.start_time
    LEFT JOIN (SELECT DISTINCT user_id FROM users WHERE level = 'paid') AS payers
        -- Joining on a hash as well lets Spark split a very active user over tasks.
        ON payers.user_id = songplay.user_id AND hash(payers.user_id) = hash(songplay.user_id)
    GROUP BY artist_id
),
mentions AS (
    SELECT artist_id, sum(events) AS named_events
    FROM (SELECT DISTINCT artist_id, name FROM artist)
    JOIN (SELECT artist AS name, count(*) AS events FROM staging_events GROUP BY artist) USING (name)
    GROUP BY artist_id
)
SELECT artist_id,
       artist_rows,
       coalesce(song_rows, 0) AS song_rows,
       coalesce(staged_rows, 0) AS staged_rows,
       coalesce(plays, 0) AS plays,
       coalesce(weekend_plays, 0) AS weekend_plays,
       coalesce(paying_listeners, 0) AS paying_listeners,
       coalesce(named_events, 0) AS named_events
FROM (SELECT artist_id, count(*) AS artist_rows FROM artist GROUP BY artist_id)
LEFT JOIN (SELECT artist_id, count(*) AS song_rows FROM song GROUP BY artist_id) USING (artist_id)
LEFT JOIN (SELECT artist_id, count(*) AS staged_rows FROM staging_songs GROUP BY artist_id) USING (artist_id)
LEFT JOIN plays USING (artist_id)
LEFT JOIN mentions USING (artist_id)
"""

# Temporary views are session-scoped, and threads querying different warehouses may share a session.
_VIEW_LOCK = Lock()


def register_views(warehouse: Warehouse) -> None:
    """Register a temporary view named after each stored table, with its declared columns and rows committed so far."""
    for table in map(warehouse.table, ALL_TABLES):
        if table.exists:
            table.read().createOrReplaceTempView(table.spec.name)
        else:
            warehouse.spark.catalog.dropTempView(table.spec.name)


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query against the current tables and return the full result. Identifiers are case-insensitive."""
    with _VIEW_LOCK:
        register_views(warehouse)
        return warehouse.spark.sql(query)
