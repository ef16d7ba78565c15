"""Functions for parsing the HTTP status and user agent logged with each event."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, replace, trim

from tunehouse.functions.columns import ColumnOrName, as_column
from tunehouse.functions.text import empty_to_null


def is_error_status(status: ColumnOrName) -> Column:
    """Check whether the status string is a 4xx or 5xx code."""
    return as_column(status).rlike(r"\A[45][0-9]{2}\z")


def is_server_error(status: ColumnOrName) -> Column:
    """Check whether the status string is a 5xx code."""
    return as_column(status).rlike(r"\A5[0-9]{2}\z")


def client_app(user_agent: ColumnOrName) -> Column:
    """Extract the app from a user agent such as ``App/5.2 (Platform; device)``, defaulting to 'unknown'."""
    return _extract_user_agent_part(user_agent, r"\A([^/]*)")


def client_platform(user_agent: ColumnOrName) -> Column:
    """Extract the platform from a user agent such as ``App/5.2 (Platform; device)``, defaulting to 'unknown'."""
    return _extract_user_agent_part(user_agent, r"\(([^;)]*)")


def _extract_user_agent_part(user_agent: ColumnOrName, pattern: str) -> Column:
    part = regexp_extract(replace(user_agent, lit('"')), pattern, 1)
    return coalesce(empty_to_null(trim(part)), lit("unknown"))
