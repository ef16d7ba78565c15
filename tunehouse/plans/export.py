"""Lossless CSV export of tables for external consumers.

Files follow RFC 4180, are UTF-8 encoded and each have a header. Null is written as an empty field
and the empty string as ``""``. Each export is written to its own subfolder and committed only when
complete, so consumers never see a partial export and in-progress reads are unaffected.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tunehouse.storage import TableSpec
from tunehouse.storage.commits import CommitLog
from tunehouse.storage.folders import Folder

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the file size: values may contain line breaks, and multiline CSV files are not splittable.
_ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, location: str) -> str:
    """Write ``df`` as the new current export at ``location`` and return the output folder's path."""
    folder = Folder(df.sparkSession, location)
    export_log = CommitLog(folder, "_exports")
    export_name = f"export-{export_log.version + 1:06d}-{uuid.uuid4().hex[:8]}"
    # Cast to string because the CSV writer's default format truncates timestamps to milliseconds.
    string_df = df.selectExpr(
        *[f"string(`{column}`) AS `{column}`" for column in df.columns]
    )
    string_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        folder.path(export_name)
    )
    export_log.commit({"folder": export_name})
    return folder.path(export_name)


def read_export(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read the current export at ``location``, failing on any malformed record."""
    folder = Folder(spark, location)
    latest_export = CommitLog(folder, "_exports").latest
    if not latest_export:
        raise FileNotFoundError(f"there is no export in {location}")
    # Spark reads both an empty field and the nullValue string as null. nullValue defaults to "",
    # so set it to a unique sentinel to preserve empty strings.
    reader = spark.read.schema(spec.ddl).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.csv(
        folder.path(latest_export["folder"]), mode="FAILFAST", enforceSchema=False
    )
