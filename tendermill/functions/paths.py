"""Parse landing zone file paths, such as ``landing/ojs=202600118/00300232_2026.xml``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
)

EDITION_PREFIX = "ojs="
NOTICE_SUFFIX = ".xml"


def is_notice_file(path: str = "path") -> Column:
    return col(path).endswith(NOTICE_SUFFIX)


def file_name(path: str = "path") -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: str = "path") -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def enclosing_editions(path: str = "path") -> Column:
    """Return an array of edition names, one for each directory in the path that starts with the edition prefix."""
    return regexp_extract_all(path, lit(rf"(?<![^/]){EDITION_PREFIX}([^/]*)/"), 1)
