"""Resolve the content of not-modified revisit records in a web archive.

When a server responds with "304 Not Modified", the crawler stores a record without a payload. Its content comes from
the latest earlier full response for the same canonical URL, provided their validators match. Its headers are that
response's headers, updated with those of the 304. Both rules follow RFC 9111, sections 4.3.4 and 3.2.

The as-of join is a single ordered pass over the headers only, with hot URLs split into ranges. The required payloads
are then shuffled once, and those referenced by very many revisits are salted.

A revisit without a URL or date is ``unplaced``, and a response missing either is never used as an original. Originals
must be strictly earlier; ties on date go to the greatest record id. Duplicate records count once. Payloads may be
empty or of any size. Empty input produces no rows, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.http import OK
from lotline.functions.text import empty_to_null
from lotline.llm.warc import get_header_value
from lotline.operators.columns import with_columns_once
from lotline.operators.ordering import OrderedGroups, previous
from lotline.operators.skew import HotKeys, join_salted, build_bloom_filter
from lotline.session import materialize_as_table

NOT_MODIFIED = 304
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PROXY_HEADERS = (
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)\A(utm_[^=]*|fbclid|gclid)(=|\z)"

_URL_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL, returning null if it is not an absolute URL.

    The scheme and host are lowercased, and an empty path becomes ``/``. Credentials, the default port, tracking
    parameters and the fragment are removed, and the remaining parameters are sorted. ``http`` and ``https`` remain
    distinct, as they do in HTTP caches.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), r"\A(?:(http:.*):80|(https:.*):443)\z", "$1$2"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    resource = F.concat(origin, F.when(path == "", "/").otherwise(path))
    return F.when(
        host != "",
        F.concat_ws(
            "?", resource, empty_to_null(F.array_join(F.sort_array(parameters), "&"))
        ),
    )


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the outcome of validating a stored response against a 304, by ETag or else by Last-Modified."""
    (stored_etag, etag), (stored_date, date) = (
        [
            get_header_value(headers, name)
            for headers in (stored_headers, revisit_headers)
        ]
        for name in ("etag", "last-modified")
    )
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    is_match = F.when(etag.isNotNull(), etag_matches).when(
        date.isNotNull(), date == stored_date
    )
    no_validators = F.coalesce(etag, date, stored_etag, stored_date).isNull()
    return (
        F.when(is_match | no_validators, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("validator_missing")
    )


def _updatable_headers(revisit_headers: Column) -> Column:
    """Return the 304 headers that may replace stored ones. Headers listed in ``Connection`` are also excluded."""
    connection_options = F.split(
        F.lower(F.coalesce(get_header_value(revisit_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )
    excluded_names = F.concat(
        F.lit([*CONNECTION_HEADERS, *PROXY_HEADERS, *PAYLOAD_HEADERS]),
        connection_options,
    )

    def drop_headers(names: Column) -> Column:
        return F.filter(
            revisit_headers,
            lambda header: ~F.array_contains(names, F.lower(header["name"])),
        )

    return F.coalesce(F.transform(F.array(excluded_names), drop_headers)[0], F.array())


def _merge_headers(stored_headers: Column, updates: Column) -> Column:
    def is_updated(header: Column) -> Column:
        return F.exists(
            updates, lambda update: F.lower(update["name"]) == F.lower(header["name"])
        )

    return F.concat(
        F.filter(stored_headers, lambda header: ~is_updated(header)), updates
    )


def _select_responses_and_revisits(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, adding a canonical ``url`` and a deduplication ``key``."""
    is_response = F.col("record_type") == "response"
    is_full = (
        is_response
        & (F.col("status") == OK)
        & F.col("is_whole")
        & F.col("payload").isNotNull()
    )
    has_not_modified_profile = (F.col("record_type") == "revisit") & F.col(
        "profile"
    ).endswith(NOT_MODIFIED_PROFILE)
    id_cols = ("record_id", "target_uri", "date")
    return records.where(
        is_full
        | has_not_modified_profile
        | (is_response & (F.col("status") == NOT_MODIFIED))
    ).select(
        *id_cols,
        "headers",
        F.xxhash64("headers").alias("variant"),
        canonical_url(F.col("target_uri")).alias("url"),
        F.xxhash64(*id_cols, "payload").alias("key"),
        is_full.eqNullSafe(True).alias("is_full"),
        "payload",
    )


def _join_original_responses(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier full response for its URL, returned as ``original``."""
    has_url_and_date = F.col("url").isNotNull() & F.col("date").isNotNull()
    response = F.when(F.col("is_full"), F.struct("key", "record_id", "date", "headers"))
    history = OrderedGroups.of(
        captures.where(has_url_and_date),
        ["url"],
        ["date", "is_full", "record_id", "key", "variant"],
    )
    joined = history.with_running(original=previous(response)).rows()
    revisits = joined.unionByName(
        captures.where(~has_url_and_date).distinct(), allowMissingColumns=True
    ).where("NOT is_full")
    outcome = F.when(~has_url_and_date, "unplaced").when(
        F.col("original").isNull(), "no_earlier_response"
    )
    outcome = outcome.otherwise(
        _validators_match(F.col("original.headers"), F.col("headers"))
    )
    return with_columns_once(
        revisits, outcome=outcome, updates=_updatable_headers(F.col("headers"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, with its ``record_id``, ``url``, ``date`` and ``outcome``.

    ``records`` holds parsed WARC records. The outcome is ``resolved``, ``validator_mismatch``, ``validator_missing``,
    ``no_earlier_response`` or ``unplaced``. ``original_id`` and ``original_date`` identify the candidate response.
    Resolved revisits also have the merged ``headers`` and the ``payload``. There is no fallback to an older response
    if the latest one fails validation.
    """
    captures = _select_responses_and_revisits(records)
    is_resolved = F.col("outcome") == "resolved"
    revisits = materialize_as_table(
        _join_original_responses(materialize_as_table(captures.drop("payload"))).select(
            *("record_id", "url", "date", "outcome"),
            F.col("original.record_id").alias("original_id"),
            F.col("original.date").alias("original_date"),
            F.when(
                is_resolved, _merge_headers(F.col("original.headers"), F.col("updates"))
            ).alias("headers"),
            "original.key",
        )
    )
    resolved = revisits.where(is_resolved)
    payloads = captures.where("is_full").select(
        F.col("date").alias("original_date"), "key", "payload"
    )
    payloads = payloads.where(build_bloom_filter(resolved.select("key")))
    hot_keys = HotKeys.find(resolved, ["original_date", "key"], row_cost=20)
    with_payloads = join_salted(
        resolved, payloads, hot_keys, F.struct("record_id", "date"), drop_copies=True
    )
    return (
        revisits.where(~is_resolved)
        .unionByName(with_payloads, allowMissingColumns=True)
        .drop("key")
    )
