"""Resolve "not modified" revisit records to the content they refer to.

A crawler stores no payload when the server reports a page as unchanged. The payload is taken from the
latest earlier full response for the same URL, provided that their validators match. That response's
headers are updated with the revisit's, following HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from tunehouse.functions.columns import let
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_stored_rows
from tunehouse.storage.scratch import Workspace

# Hop-by-hop headers, which are never forwarded (RFC 9110, 7.6.1).
_CONNECTION_HEADERS = """connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization
    proxy-connection te trailer upgrade""".split()
# Headers that describe the stored payload, which a revisit cannot override.
_PAYLOAD_HEADERS = "content-encoding content-length content-md5 content-range transfer-encoding".split()
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|fbclid|gclid)(=|$)"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
_CONTENT_COLUMNS = ["record_id", "date", "payload_digest", "headers", "payload"]


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL for web archive lookups.

    Strips the ``http`` or ``https`` scheme, credentials, ``www.``, default ports, the fragment and
    tracking parameters. Lowercases the host, defaults a missing path to ``/``, resolves ``.`` and
    ``..`` segments, normalizes percent-encoding and sorts the remaining query parameters.
    """

    def build_url(stripped_url: Column) -> Column:
        host = regexp_replace(
            lower(regexp_extract(stripped_url, r"^[^/?]*", 0)),
            r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$",
            "",
        )
        path = let(
            regexp_extract(stripped_url, r"^[^/?]*/?([^?]*)", 1), _remove_dot_segments
        )
        params = split(regexp_extract(stripped_url, r"\?(.*)", 1), "&")
        filtered_params = F.filter(
            params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
        )
        query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
        return when(
            stripped_url != "", concat_ws("?", concat(host, lit("/"), path), query)
        )

    return let(
        regexp_replace(
            _normalize_percent_encoding(trim(url)), r"(?is)^https?://|#.*", ""
        ),
        build_url,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_archives`` schema.

    Each row has the revisit's ``record_id``, ``url``, ``date`` and ``canonical_url``, and an ``outcome``:

    - ``resolved``: the revisit and the response share a validator, and none conflict;
    - ``mismatch``: the payload digests or ETags differ, or Last-Modified differs when either ETag is missing;
    - ``unverified``: the two records share no validator;
    - ``no_response``: no earlier response has the same URL, status 200 and an untruncated payload.

    ``response_id`` and ``response_date`` identify the response that was checked. ``headers`` and
    ``payload`` are null unless the revisit is resolved. There is no fallback to older responses.

    The response must be strictly earlier than the revisit, and ties between responses are broken by
    the greatest record id. Records without a URL or date never match. Duplicate revisits are
    preserved in the result, while duplicate responses count once. Other columns are ignored.
    """
    is_full_response = expr(
        "lower(type) = 'response' AND status = 200 AND truncated IS NULL"
    )
    is_revisit = expr(
        "lower(type) = 'revisit' AND (endswith(profile, '/server-not-modified') OR status = 304)"
    )
    candidates_df = records.filter(is_full_response | is_revisit).select(
        *_CONTENT_COLUMNS,
        "url",
        is_full_response.alias("is_response"),
        xxhash64(*_CONTENT_COLUMNS).alias("tie_breaker"),
        canonical_url(col("url")).alias("canonical_url"),
    )
    with Workspace(records.sparkSession) as workspace:
        # Materializing gives each record a unique row id, so payloads are shuffled only once, in the final join.
        materialized_df = workspace.keep(
            candidates_df.withColumn("headers", coalesce("headers", array()))
        )
        captures_df = number_stored_rows(materialized_df, "capture")
        linked_df = (
            captures_df.filter("NOT is_response")
            .drop("payload")
            .join(_asof_join_responses(captures_df, workspace), "capture", "left")
        )
        # Unmatched revisits use their own row id as the join key to avoid skew on null.
        revisits_df = workspace.keep(
            linked_df.withColumn("response", coalesce("response", "capture"))
        )
    responses_df = captures_df.filter("is_response").select(
        col("capture").alias("response"), struct(*_CONTENT_COLUMNS).alias("stored")
    )
    joined_df = skew_join(revisits_df, responses_df, "response", "left").withColumn(
        "outcome", _resolution_status()
    )
    is_resolved = col("outcome") == "resolved"
    return joined_df.select(
        "record_id",
        "url",
        "date",
        "canonical_url",
        "outcome",
        col("stored.record_id").alias("response_id"),
        col("stored.date").alias("response_date"),
        when(is_resolved, _merge_headers(col("stored.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes (RFC 3986, 6.2.2)."""

    def normalize_escape(part: Column) -> Column:
        character = decode(unhex(substring(part, 2, 2)), "ISO-8859-1")
        escape = when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            upper(substring(part, 1, 3))
        )
        return when(
            part.rlike(f"^{_PERCENT_ESCAPE}"), concat(escape, substr(part, lit(4)))
        ).otherwise(part)

    parts = transform(split(url, f"(?={_PERCENT_ESCAPE})"), normalize_escape)
    return when(url.contains("%"), array_join(parts, "")).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(^|/)\.\.?$", "$0/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return when(
        path.rlike(r"(^|/)\.\.?(/|$)"), array_join(resolved_segments, "/")
    ).otherwise(path)


def _asof_join_responses(captures_df: DataFrame, workspace: Workspace) -> DataFrame:
    """As-of join each revisit's ``capture`` to the latest earlier ``response``, using only key columns.

    Captures are range-partitioned by URL and time into evenly sized partitions. A revisit uses the
    latest earlier response in its own partition and falls back to the one carried forward from
    preceding partitions, so no window has to hold all captures of a URL.
    """
    order_cols = ["date", "is_response", "record_id", "tie_breaker", "capture"]
    partition_cols = ["canonical_url", "slice"]
    keys_df = captures_df.select("canonical_url", *order_cols).dropna(
        subset=["canonical_url", "date"]
    )
    partitioned_df = workspace.store(
        keys_df.repartitionByRange("canonical_url", *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    latest_response = F.max(when(col("is_response"), struct(*order_cols)))

    preceding_window = (
        Window.partitionBy("canonical_url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_latest_df = partitioned_df.groupBy(*partition_cols).agg(
        latest_response.alias("latest")
    )
    carryover_df = partition_latest_df.select(
        *partition_cols, F.max("latest").over(preceding_window).alias("carried")
    ).dropna()
    running_latest_df = partitioned_df.withColumn(
        "latest",
        latest_response.over(Window.partitionBy(*partition_cols).orderBy(*order_cols)),
    )
    revisits_df = skew_join(
        running_latest_df.filter("NOT is_response"),
        carryover_df,
        partition_cols,
        "left",
    )
    return revisits_df.select(
        "capture", coalesce("latest.capture", "carried.capture").alias("response")
    ).dropna()


def _resolution_status() -> Column:
    def header_matches(name: str, ignore_pattern: str) -> Column:
        revisit_value, stored_value = (
            regexp_replace(_get_header(col(col_name), name), ignore_pattern, "")
            for col_name in ("headers", "stored.headers")
        )
        return revisit_value == stored_value

    revisit_digest = lower("payload_digest")
    stored_digest = lower("stored.payload_digest")
    same_algorithm = substring_index(revisit_digest, ":", 1) == substring_index(
        stored_digest, ":", 1
    )
    # `least` skips nulls: the result is false if any check fails, and null if none applies.
    validators_match = least(
        when(same_algorithm, revisit_digest == stored_digest),
        coalesce(header_matches("etag", "^W/"), header_matches("last-modified", ";.*")),
    )
    return (
        when(isnull("stored"), "no_response")
        .when(validators_match.isNull(), "unverified")
        .when(validators_match, "resolved")
        .otherwise("mismatch")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    def drop_hop_by_hop(headers: Column) -> Column:
        connection_options = split(
            lower(coalesce(_get_header(headers, "connection"), lit(""))), r"\s*,\s*"
        )
        return _drop_headers(
            headers, concat(connection_options, lit(_CONNECTION_HEADERS))
        )

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, lambda header: lower(header["name"]))
        return concat(
            _drop_headers(drop_hop_by_hop(stored_headers), updated_names), updates
        )

    return let(
        _drop_headers(drop_hop_by_hop(revisit_headers), lit(_PAYLOAD_HEADERS)),
        apply_updates,
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    return let(
        names,
        lambda excluded: F.filter(
            headers, lambda header: ~array_contains(excluded, lower(header["name"]))
        ),
    )


def _get_header(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0).value
