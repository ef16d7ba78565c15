"""Replay of quarantined lines that can be repaired by truncating a string or nulling an invalid number.

Only the load error table is needed as input, so the source files need not exist anymore.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, collect_list, first, lit, struct, when

from tunehouse.functions.text import truncate_to_bytes
from tunehouse.operators.joins import union_all
from tunehouse.schema import LOAD_ERRORS, MAX_TEXT_BYTES, STAGING_TABLES
from tunehouse.sources.json_lines import coerce_values
from tunehouse.storage import TableSpec, Warehouse

_LINE_KEY = ["filename", "line_number"]
_REPAIR_COLUMNS = {
    "filename": "string",
    "line_number": "bigint",
    "colname": "string",
    "err_code": "string",
    "loaded_value": "string",
}
_REPAIRABLE_ERROR_CODES = ("too_long", "bad_number")


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Append lines whose errors are all repairable to their staging tables, and report every error.

    A line is keyed by file and line number, and is loaded once regardless of repeated rejections or reruns:
    the table ``<staging table>_repairs`` records it in the same step. The report has each error's
    ``outcome`` (``loaded`` or ``rejected``) and, for a truncated string, its ``loaded_value``.
    Errors from before the last reset refer to rows that no longer exist, and are excluded.
    """
    return union_all(_replay_table(warehouse, spec) for spec in STAGING_TABLES)


def _replay_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    staging = warehouse.existing(spec)
    repairs = warehouse.companion(
        staging, TableSpec(f"{spec.name}_repairs", _REPAIR_COLUMNS)
    )
    errors = (
        warehouse.ensure(LOAD_ERRORS)
        .read(hidden=True)
        .filter(col("target_table") == spec.name)
    )
    if created_at := staging.notes.get("created_at"):
        errors = errors.filter(
            col("starttime") >= lit(created_at).cast("timestamp_ntz")
        )

    attempts = errors.join(repairs.read(), _LINE_KEY, "anti").groupBy(
        *_LINE_KEY, "starttime", "load_id"
    )
    attempt_errors = collect_list(
        struct("colname", "err_code", "raw_field_value")
    ).alias("faults")
    repairable = attempts.agg(
        bool_and(col("err_code").isin(*_REPAIRABLE_ERROR_CODES)).alias("mendable"),
        struct("starttime", first("texts").alias("texts"), attempt_errors).alias(
            "attempt"
        ),
    ).filter("mendable")
    lines = repairable.groupBy(*_LINE_KEY).agg(F.max("attempt").alias("latest"))
    lineage_columns = col("filename").alias("object_key"), col("line_number").alias(
        "line_no"
    )
    draft = staging.write(
        lines.select(
            *coerce_values(col("latest.texts"), spec), *lineage_columns, "latest.faults"
        )
    )

    repaired = staging.preview(draft).selectExpr(
        "object_key AS filename", "line_no AS line_number", "inline(faults)"
    )
    truncated = when(
        col("err_code") == "too_long",
        truncate_to_bytes("raw_field_value", MAX_TEXT_BYTES),
    )
    repairs.append(
        repaired.withColumn("loaded_value", truncated).drop("raw_field_value")
    )
    staging.append(draft, **{repairs.spec.name: repairs.version})

    error_key = [*_LINE_KEY, "colname", "err_code"]
    distinct_errors = errors.select("target_table", *error_key).distinct()
    return distinct_errors.join(
        repairs.read().withColumn("outcome", lit("loaded")), error_key, "left"
    ).selectExpr(
        "target_table",
        "filename",
        "line_number AS line_no",
        "colname",
        "err_code",
        "coalesce(outcome, 'rejected') AS outcome",
        "loaded_value",
    )
