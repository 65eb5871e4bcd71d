"""HTTP status codes, header lookup and last-modified timestamp parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import extract_first_match, strip_text

OK = 200
REDIRECT_STATUSES = (301, 302)
GONE_STATUSES = (404, 410)
# Status codes that indicate the listing's state. Any other code only means that the request failed.
CONCLUSIVE_STATUSES = (OK, *REDIRECT_STATUSES, *GONE_STATUSES)

_YEAR_AND_TIME_PATTERN = r"(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"
HTTP_DATE_PATTERN = rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{{2}} [A-Z][a-z]{{2}} {_YEAR_AND_TIME_PATTERN}) GMT\z"
BROWSER_DATE_PATTERN = rf"\A([0-9]{{2}}/[0-9]{{2}}/{_YEAR_AND_TIME_PATTERN})\z"


def _parse_utc_timestamp(text: Column, timestamp_format: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(timestamp_format + "X"))


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if there is none."""
    matching_headers = F.filter(
        headers, lambda header: header["name"].rlike(rf"(?i)\A\Q{name}\E\z")
    )
    return F.get(matching_headers, 0)["value"]


def parse_http_date(text: Column) -> Column:
    """Parse a date such as ``Mon, 02 Oct 2023 09:30:00 GMT``. Return null for other formats and invalid dates."""
    return _parse_utc_timestamp(
        extract_first_match(strip_text(text), HTTP_DATE_PATTERN), "dd MMM yyyy HH:mm:ss"
    )


def parse_last_modified(headers: Column) -> Column:
    """Parse the ``Last-Modified`` header. Return null if it is missing or malformed."""
    return parse_http_date(header_value(headers, "Last-Modified"))


def dom_last_modified(text: Column) -> Column:
    """Parse a browser's ``document.lastModified`` (``MM/dd/yyyy HH:mm:ss``) as UTC. Return null if malformed."""
    return _parse_utc_timestamp(
        extract_first_match(text, BROWSER_DATE_PATTERN), "MM/dd/yyyy HH:mm:ss"
    )
