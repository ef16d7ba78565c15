"""Inspect and profile a delivery before loading it."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    posexplode_outer,
    schema_of_variant_agg,
    size,
    sort_array,
    substring_index,
    when,
)

from tunehouse.functions.columns import with_pushdown_barrier
from tunehouse.functions.epoch import parse_epoch_ms, to_date
from tunehouse.functions.json_text import (
    first_key,
    parse_variant_map,
    parse_string_map,
    parse_object,
    value_type,
)
from tunehouse.operators.joins import skew_join, union_all
from tunehouse.operators.numbering import number_rows, top_per_group
from tunehouse.schema import STAGING_EVENTS
from tunehouse.sources.files import list_objects
from tunehouse.sources.json_lines import extract_mapped_values
from tunehouse.sources.path_maps import PathMap, read_path_maps
from tunehouse.storage import TableSpec
from tunehouse.storage.scratch import materialize

COMBINED_RECORDS = TableSpec(
    "combined_records",
    {
        "row_index": "bigint",
        "object_key": "string",
        "line_no": "bigint",
        "fields": "map<string,string>",
    },
    sort_key="row_index",
    sort_per_file=True,
    identity="row_index",
)

_PATH_HITS = TableSpec(
    "path_hits", {"map_name": "string", "position": "int", "text": "string"}
)
_SEEN_KEYS = TableSpec(
    "seen_keys", {"map_name": "string", "object_key": "string", "json_key": "string"}
)


def list_sources(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """List objects matching any prefix, with sizes in MB. ``has_data`` is false for empty files and folder markers."""
    has_data = expr("size_bytes > 0 AND NOT endswith(object_key, '/') AS has_data")
    listing = objects.select(
        "object_key", "bucket", _key_prefix(prefixes), _size_mb(), has_data
    )
    return listing.filter("key_prefix IS NOT NULL")


def build_file_inventory(
    spark: SparkSession, root: str, prefixes: Sequence[str]
) -> DataFrame:
    """List files matching any prefix with their sizes, including empty and hidden files, without opening them."""
    return list_objects(spark, root, *prefixes).select(
        "object_key",
        _key_prefix(prefixes),
        "size_bytes",
        _size_mb(),
        (col("size_bytes") == 0).alias("is_empty"),
    )


def reconcile_delivery(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each file's size in the bucket listing with the bytes read, assuming one byte per line ending."""
    read_stats = lines.groupBy("object_key").agg(
        count("*").alias("lines_read"),
        F.sum(octet_length("raw_line") + 1).alias("bytes_read"),
    )
    listing = objects.select("object_key", col("size_bytes").alias("listed_bytes"))
    no_lines_read = col("lines_read") == 0
    status = (
        when(col("listed_bytes").isNull(), "unlisted")
        .when(no_lines_read & (col("listed_bytes") == 0), "empty")
        .when(no_lines_read, "unread")
        .when(col("bytes_read") != col("listed_bytes"), "size_differs")
        .otherwise("ok")
    )
    return (
        listing.join(read_stats, "object_key", "full")
        .fillna(0, ["lines_read", "bytes_read"])
        .withColumn("status", status)
    )


def measure_lateness(objects: DataFrame, events: DataFrame) -> DataFrame:
    """Count delivered events and files by ``days_late``, the days between an event and its file's arrival.

    ``days_late`` is null if the event timestamp cannot be parsed or its ``object_key`` is not in the listing.
    """
    daily_counts = events.groupBy(
        "object_key", to_date(parse_epoch_ms("ts")).alias("event_date")
    ).count()
    return (
        daily_counts.join(objects, "object_key", "left")
        .groupBy(
            datediff(col("last_modified").cast("date"), "event_date").alias("days_late")
        )
        .agg(
            F.sum("count").alias("events"), count_distinct("object_key").alias("files")
        )
    )


def preview_lines(lines: DataFrame, num_lines: int = 3) -> DataFrame:
    """Return the first ``num_lines`` raw lines of each file."""
    return top_per_group(
        lines, ["object_key"], ["line_no", "raw_line"], num_lines, "place"
    ).drop("place")


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Count the JSON objects in each source and infer their merged schema, including nested fields.

    Fields with incompatible types are reported as ``VARIANT``.
    """
    documents = lines.select(
        _source(), with_pushdown_barrier(parse_object("raw_line")).alias("document")
    )
    return (
        documents.filter("document IS NOT NULL")
        .groupBy("source")
        .agg(
            count("*").alias("records"),
            schema_of_variant_agg("document").alias("schema"),
        )
    )


def count_values_per_file(
    lines: DataFrame, json_path: str, column_name: str
) -> DataFrame:
    """Count the lines in each file by their value at a JSON path, including null."""
    records = extract_mapped_values(
        lines, PathMap(column_name, "", "", [json_path])
    ).filter("texts IS NOT NULL")
    return records.groupBy("object_key", col("texts")[0].alias(column_name)).agg(
        count("*").alias("line_count")
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Profile the completeness and value types of each top-level JSON key, per source (top-level folder)."""
    records = lines.select(
        _source(),
        "raw_line",
        with_pushdown_barrier(parse_variant_map("raw_line")).alias("fields"),
    ).filter("fields IS NOT NULL")
    entries = records.select(
        "source",
        "raw_line",
        posexplode_outer("fields").alias("position", "json_key", "value"),
    )
    # Count each record once: at its first entry, or at the null row posexplode_outer emits for an empty object.
    type_counts = materialize(
        entries.groupBy(
            "source",
            "json_key",
            value_type(col("value"), col("raw_line"), col("json_key")).alias(
                "value_type"
            ),
        ).agg(
            count("*").alias("values"),
            expr("count_if(coalesce(position, 0) = 0) AS records"),
        )
    )
    source_totals = type_counts.groupBy("source").agg(F.sum("records").alias("records"))
    key_stats = (
        type_counts.filter("json_key IS NOT NULL")
        .groupBy("source", "json_key")
        .agg(
            F.sum("values").alias("present"),
            F.sum(when(col("value_type").isNull(), col("values")).otherwise(0)).alias(
                "null_values"
            ),
            array_join(sort_array(collect_list("value_type")), ",").alias(
                "value_types"
            ),
        )
    )
    types = col("value_types")
    inferred_type = when(types == "float,integer", "float").when(
        (types == "") | types.contains(","), "string"
    )
    return skew_join(key_stats, source_totals, "source").select(
        "source",
        "json_key",
        "present",
        (col("records") - col("present")).alias("missing"),
        "null_values",
        "value_types",
        inferred_type.otherwise(types).alias("inferred_type"),
    )


def combine_records(lines: DataFrame) -> DataFrame:
    """Combine the JSON objects from all files, keeping every field, with a 0-based index ordered by file and line.

    Fields are stored in a string map rather than as columns, because keys may differ only by case
    and the number of keys is unbounded.
    """
    fields = with_pushdown_barrier(parse_string_map("raw_line")).alias("fields")
    records = lines.select("object_key", "line_no", fields).filter("fields IS NOT NULL")
    return number_rows(records, "row_index", order=["object_key", "line_no"])


def measure_field_coverage(
    records: DataFrame, selected_keys: Sequence[str]
) -> DataFrame:
    """Return each combined record's selected fields and how many of the dataset's fields it populates."""
    total_fields = (
        records.select(explode(map_keys("fields")).alias("key"))
        .agg(count_distinct("key"))
        .scalar()
    )
    non_null_count = size(array_compact(map_values("fields")))
    return records.select(
        "row_index",
        "object_key",
        "line_no",
        *[col("fields")[key].alias(key) for key in selected_keys],
        non_null_count.alias("filled_fields"),
        (total_fields - non_null_count).cast("int").alias("empty_fields"),
    )


def audit_path_maps(
    path_maps: DataFrame, log_lines: DataFrame, song_lines: DataFrame
) -> DataFrame:
    """Count the records with a value at each JSON path of each map. ``is_dead`` flags paths that load only nulls."""
    value_dfs = [_PATH_HITS.empty(path_maps.sparkSession)]
    for path_map, lines in _iter_maps_with_lines(path_maps, log_lines, song_lines):
        value_dfs.append(
            extract_mapped_values(lines, path_map).select(
                lit(path_map.map_name).alias("map_name"),
                posexplode("texts").alias("position", "text"),
            )
        )
    match_counts = (
        union_all(value_dfs)
        .groupBy("map_name", "position")
        .agg(count("*").alias("records"), count("text").alias("found"))
    )
    paths = path_maps.select(
        "map_name", posexplode("jsonpaths").alias("position", "json_path")
    )
    return (
        paths.join(match_counts, ["map_name", "position"], "left")
        .fillna(0, ["records", "found"])
        .selectExpr(
            "map_name",
            "position + 1 AS path_no",
            "json_path",
            "records",
            "found",
            "records > 0 AND found = 0 AS is_dead",
        )
    )


def find_unmapped_keys(
    path_maps: DataFrame, log_lines: DataFrame, song_lines: DataFrame
) -> DataFrame:
    """Find the unmapped top-level JSON keys in each path map's files, and the first file containing each key."""
    unmapped_dfs = [_SEEN_KEYS.empty(path_maps.sparkSession)]
    json_keys = explode(map_keys(parse_variant_map("raw_line"))).alias("json_key")
    for path_map, lines in _iter_maps_with_lines(path_maps, log_lines, song_lines):
        mapped_keys = [
            key for key in map(first_key, path_map.jsonpaths) if key is not None
        ]
        entries = lines.select(
            lit(path_map.map_name).alias("map_name"), "object_key", json_keys
        )
        unmapped_dfs.append(entries.filter(~col("json_key").isin(mapped_keys)))
    return (
        union_all(unmapped_dfs)
        .groupBy("map_name", "json_key")
        .agg(count("*").alias("records"), F.min("object_key").alias("first_file"))
    )


def _key_prefix(prefixes: Sequence[str]) -> Column:
    matches = [
        when(col("object_key").startswith(prefix), prefix) for prefix in prefixes
    ]
    return coalesce(*matches).alias("key_prefix")


def _size_mb() -> Column:
    """Return the size in MB, rounded as a decimal because a double cannot represent rounding midpoints exactly."""
    return (
        F.round(col("size_bytes").cast("decimal(19,0)") / 1_000_000, 3)
        .cast("double")
        .alias("size_mb")
    )


def _source() -> Column:
    """Return the top-level folder of the object key."""
    return substring_index("object_key", "/", 1).alias("source")


def _iter_maps_with_lines(
    path_maps: DataFrame, log_lines: DataFrame, song_lines: DataFrame
) -> Iterator[tuple[PathMap, DataFrame]]:
    for path_map in read_path_maps(path_maps):
        lines = (
            log_lines if path_map.target_table == STAGING_EVENTS.name else song_lines
        )
        yield path_map, lines.filter(col("object_key").startswith(path_map.key_prefix))
