"""Bronze layer: stored rows with date strings parsed into dates and timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tendermill.functions.dates import parse_date_sql, parse_timestamp_sql

# Defined as SQL expressions so that catalog views can share them with the functions below.
NOTICE_DATE_CASTS = {
    name: parse_date_sql(name) for name in ("issue_date", "publication_date")
}
LOT_DEADLINE_CASTS = {
    "submission_deadline_date": parse_date_sql("submission_deadline_date"),
    "submission_deadline_time": parse_timestamp_sql(
        "submission_deadline_date", "submission_deadline_time"
    ),
}


def clean_notices(notices: DataFrame) -> DataFrame:
    """Parse the issue and publication dates, each from its own string column."""
    return notices.withColumns(
        {name: expr(sql_expr) for name, sql_expr in NOTICE_DATE_CASTS.items()}
    )


def clean_lots(lots: DataFrame) -> DataFrame:
    """Parse the submission deadline into a date and, combined with its time of day, a timestamp."""
    return lots.withColumns(
        {name: expr(sql_expr) for name, sql_expr in LOT_DEADLINE_CASTS.items()}
    )


def unchanged(rows: DataFrame) -> DataFrame:
    """Pass a source table through unchanged."""
    return rows
