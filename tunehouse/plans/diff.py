"""Compare two warehouses to review the effect of a reload or rebuild before publishing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tunehouse.functions.columns import fingerprint
from tunehouse.operators.joins import union_all
from tunehouse.schema import STAR_TABLES
from tunehouse.session import small_tasks
from tunehouse.storage import Warehouse
from tunehouse.storage.scratch import materialize

# Grouping key for each table's diff counts.
_KEYS = {
    "songplay": "song_id",
    "users": "user_id",
    "song": "song_id",
    "artist": "artist_id",
    "time": "date(start_time)",
}


def compare_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return old, new, removed and added row counts for each star schema table and key that differs.

    Full rows are compared, excluding identity columns, and identical rows are matched one to one.
    Only row fingerprints are shuffled, after partial aggregation of duplicates. The comparison runs
    eagerly with parallelism scaled to the row count, and the result is read from shared storage.
    """
    fingerprints = union_all(
        warehouse.read(spec).select(
            lit(spec.name).alias("table_name"),
            expr(f"string({_KEYS[spec.name]}) AS key_value"),
            fingerprint(spec.content).alias("content"),
            lit(is_new).alias("is_new"),
        )
        for warehouse, is_new in ((old, False), (new, True))
        for spec in STAR_TABLES
    )
    differences = (
        fingerprints.groupBy("table_name", "key_value", "content")
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
        .groupBy("table_name", "key_value")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            expr("sum(greatest(old - new, 0)) AS removed_rows"),
            expr("sum(greatest(new - old, 0)) AS added_rows"),
        )
        .filter("removed_rows + added_rows > 0")
    )
    with small_tasks(fingerprints.sparkSession, fingerprints.count()):
        return materialize(differences)
