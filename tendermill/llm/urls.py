"""URL parsing and canonicalization. A URL that is null or missing ``://`` has empty components."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
)

from tendermill.llm.rows import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify a campaign, click or session rather than a page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:utm_\w+|fbclid|gclid|msclkid|mc_cid|mc_eid|phpsessid|jsessionid)(?:=|$)"
)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _canonical_host(url: Column) -> Column:
    return regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443|:)?$", ""
    )


def _canonical_path_and_query(url: Column) -> Column:
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = concat_ws("&", sort_array(params))
    return concat(
        rtrim(extract_path(url), lit("/")), regexp_replace(query, "^(?=.)", "?")
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, such as ``example.org/a?x=1&y=2``.

    Strips the scheme, credentials, ``www.``, default ports, trailing slashes, tracking parameters and the fragment,
    lowercases the host, and sorts the remaining query parameters.
    """
    return concat(_canonical_host(url), _canonical_path_and_query(url))


def url_key(url: Column) -> Column:
    """Return the canonical URL with its host reversed, such as ``org,example)/a``, so URLs sort by domain."""
    return concat(
        concat_ws(",", reverse(split(_canonical_host(url), r"\."))),
        lit(")"),
        _canonical_path_and_query(url),
    )
