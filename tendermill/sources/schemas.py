"""Schemas and keys of the source tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tendermill.vocabulary import LOT_KEY, NOTICE_ID

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
DATE = DateType()
MOMENT = TimestampType()
BYTES = BinaryType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a schema with the given column types overridden and any new columns appended."""
    return columns(**{field.name: field.dataType for field in schema} | types)


# The four tables that notice files are parsed into.
STORED_TABLES = {
    "notices": columns(
        notice_publication_id=TEXT,
        notice_uuid=TEXT,
        notice_type=TEXT,
        subtype_code=TEXT,
        issue_date=TEXT,
        publication_date=TEXT,
        gazette_id=TEXT,
        language=TEXT,
        regulatory_domain=TEXT,
        buyer_org_ref=TEXT,
        buyer_legal_type=TEXT,
        procurement_procedure=TEXT,
        estimated_value=NUMBER,
        estimated_currency=TEXT,
        total_value=NUMBER,
        total_currency=TEXT,
        source_file=TEXT,
    ),
    "lots": columns(
        notice_publication_id=TEXT,
        lot_id=TEXT,
        name=TEXT,
        description=TEXT,
        procurement_type=TEXT,
        cpv_code=TEXT,
        value=NUMBER,
        currency=TEXT,
        status=TEXT,
        submission_deadline_date=TEXT,
        submission_deadline_time=TEXT,
        tenderer_org_ref=TEXT,
        nb_tenders_received=INTEGER,
    ),
    "award_criteria": columns(
        notice_publication_id=TEXT,
        lot_id=TEXT,
        criterion_index=INTEGER,
        criterion_type=TEXT,
        description=TEXT,
        weight=NUMBER,
        weight_type=TEXT,
    ),
    "organizations": columns(
        notice_publication_id=TEXT,
        org_ref=TEXT,
        name=TEXT,
        city=TEXT,
        country_code=TEXT,
        company_id=TEXT,
        website=TEXT,
    ),
}

# Logical primary keys. They are not enforced: stored rows may have duplicate or partially null keys.
TABLE_KEYS = {
    "notices": (NOTICE_ID,),
    "lots": LOT_KEY,
    "award_criteria": (*LOT_KEY, "criterion_index"),
    "organizations": (NOTICE_ID, "org_ref"),
}

SOURCE_TABLES = {
    **STORED_TABLES,
    "edition_packages": columns(
        package_id=INTEGER, edition=TEXT, fetched_at=MOMENT, archive_bytes=BYTES
    ),
    "notice_files": columns(path=TEXT, modified_at=MOMENT, content=TEXT),
    "cpv_codes": columns(code=TEXT, name=TEXT),
    "prior_scores": columns(
        notice_publication_id=TEXT,
        lot_id=TEXT,
        p_low_competition=NUMBER,
        expected_value=NUMBER,
    ),
    "run_status": columns(run_time=TEXT, task=TEXT, status=TEXT, message=TEXT),
    "tool_calls": columns(call_id=INTEGER, called_at=MOMENT, tool=TEXT, arguments=TEXT),
}
