"""Shred notice XML files into rows of the four stored tables.

Each file is parsed once into a single nested row. Type casting, deduplication and the lookups between results, tenders
and parties are array expressions on that row, so shredding needs no shuffle regardless of the number of files.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    format_string,
    from_json,
    inline,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tendermill.functions.arrays import (
    evaluate_once,
    deduplicate_by_fields,
    index_by,
    last_value,
)
from tendermill.functions.numbers import finite_number, whole_number
from tendermill.functions.paths import file_name, is_notice_file, parent_folder
from tendermill.functions.records import to_json_record
from tendermill.sources.documents import ArrayField, FetchFn, Layout, read_xml
from tendermill.sources.schemas import (
    INTEGER,
    NUMBER,
    STORED_TABLES,
    TEXT,
    columns,
    extend_schema,
)
from tendermill.vocabulary import NOTICE_ID

MALFORMED = "malformed xml"
MISSING_ID = "no publication id"
ERROR_TAG = "__error__"

REJECTED_FILES = columns(path=TEXT, source_file=TEXT, reason=TEXT, detail=TEXT)
_LOT_RESULTS_SCHEMA = columns(
    notice_publication_id=TEXT,
    lot_id=TEXT,
    status=TEXT,
    nb_tenders_received=INTEGER,
    tender_id=TEXT,
    party_id=TEXT,
    tenderer_org_ref=TEXT,
)

# XML path of each field in a notice document.
_PUBLICATION_ID_PATH = "//NoticePublicationID"
_ESTIMATED_VALUE_PATH = (
    "ProcurementProject/RequestedTenderTotal/EstimatedOverallContractAmount"
)
_NOTICE_LAYOUT: Layout = {
    "notice_uuid": "ID",
    "subtype_code": "//NoticeSubType/SubTypeCode",
    "issue_date": "IssueDate",
    "publication_date": "//PublicationDate",
    "gazette_id": "//GazetteID",
    "language": "NoticeLanguageCode",
    "regulatory_domain": "RegulatoryDomain",
    "buyer_org_ref": "ContractingParty/Party/PartyIdentification/ID",
    "buyer_legal_type": "ContractingParty/ContractingPartyType/PartyTypeCode",
    "procurement_procedure": "TenderingProcess/ProcedureCode",
    "estimated_value": _ESTIMATED_VALUE_PATH,
    "estimated_currency": f"{_ESTIMATED_VALUE_PATH}@currencyID",
    "total_value": "//NoticeResult/TotalAmount",
    "total_currency": "//NoticeResult/TotalAmount@currencyID",
}
_LOT_LAYOUT: Layout = {
    "lot_id": "ID",
    "name": "ProcurementProject/Name",
    "description": "ProcurementProject/Description",
    "procurement_type": "ProcurementProject/ProcurementTypeCode",
    "cpv_code": "ProcurementProject/MainCommodityClassification/ItemClassificationCode",
    "value": _ESTIMATED_VALUE_PATH,
    "currency": f"{_ESTIMATED_VALUE_PATH}@currencyID",
    "submission_deadline_date": "TenderingProcess/TenderSubmissionDeadlinePeriod/EndDate",
    "submission_deadline_time": "TenderingProcess/TenderSubmissionDeadlinePeriod/EndTime",
}
_LOT_DETAILS_LAYOUT: Layout = {
    "additional_cpv_code": "ProcurementProject/AdditionalCommodityClassification/ItemClassificationCode",
}
_CRITERION_LAYOUT: Layout = {
    "criterion_type": "AwardingCriterionTypeCode",
    "description": "Description",
    "weight": "//ParameterNumeric",
    "weight_type": "//ParameterCode",
}
_ORGANIZATION_LAYOUT: Layout = {
    "org_ref": "Company/PartyIdentification/ID",
    "name": "Company/PartyName/Name",
    "city": "Company/PostalAddress/CityName",
    "country_code": "Company/PostalAddress/Country/IdentificationCode",
    "company_id": "Company/PartyLegalEntity/CompanyID",
    "website": "Company/WebsiteURI",
}
_RESULT_LAYOUT: Layout = {
    "lot_id": "TenderLot/ID",
    "status": "TenderResultCode",
    "tender_id": "LotTender/ID",
    "statistics": ArrayField(
        "ReceivedSubmissionsStatistics",
        {"code": "StatisticsCode", "figure": "StatisticsNumeric"},
    ),
}
_OUTCOME_LAYOUT: Layout = {
    "results": ArrayField("//NoticeResult/LotResult", _RESULT_LAYOUT),
    "tenders": ArrayField(
        "//NoticeResult/LotTender", {"tender_id": "ID", "party_id": "TenderingParty/ID"}
    ),
    "parties": ArrayField(
        "//NoticeResult/TenderingParty", {"party_id": "ID", "org_ref": "Tenderer/ID"}
    ),
}
_BID_COUNT_CODE = "tenders"


def _build_row(
    schema: StructType, get_text: Callable[[str], Column], **derived: Column
) -> Column:
    """Build a struct matching ``schema`` from the ``derived`` fields, parsing the other fields from their text."""
    overrides = {NOTICE_ID: col(NOTICE_ID), **derived}

    def build_field(name: str) -> Column:
        if name in overrides:
            return overrides[name]
        return (
            finite_number(get_text(name))
            if schema[name].dataType == NUMBER
            else get_text(name)
        )

    return struct(*(build_field(name).alias(name) for name in schema.names))


@cache
def _build_outcome_indexes() -> Column:
    """Index the document's results, tenders and parties by id. For duplicate ids, later entries take precedence."""

    def extract_bid_counts(result: Column) -> Column:
        bid_statistics = F.filter(
            result["statistics"], lambda statistic: statistic["code"] == _BID_COUNT_CODE
        )
        return transform(
            bid_statistics,
            lambda statistic: struct(
                result["lot_id"].alias("lot_id"),
                finite_number(statistic["figure"]).alias("bids"),
            ),
        )

    results = col("results")
    return struct(
        index_by(results, "lot_id", "status", skip_nulls=False).alias("status"),
        index_by(
            flatten(transform(results, extract_bid_counts)), "lot_id", "bids"
        ).alias("bids"),
        index_by(results, "lot_id", "tender_id").alias("tender"),
        index_by(col("tenders"), "tender_id", "party_id").alias("party"),
        index_by(col("parties"), "party_id", "org_ref").alias("organization"),
    )


def _resolve_lot_outcome(indexes: Column, lot_id: Column) -> dict[str, Column]:
    """Look up a lot's status and bid count, and resolve its winner through the winning tender and tendering party."""
    tender_id = last_value(indexes["tender"], lot_id)
    party_id = last_value(indexes["party"], tender_id)
    return {
        "status": last_value(indexes["status"], lot_id),
        "nb_tenders_received": evaluate_once(
            last_value(indexes["bids"], lot_id), whole_number
        ),
        "tender_id": tender_id,
        "party_id": party_id,
        "tenderer_org_ref": last_value(indexes["organization"], party_id),
    }


def _with_outcomes(lots: Column, schema: StructType) -> Column:
    return evaluate_once(
        _build_outcome_indexes(),
        lambda indexes: transform(
            deduplicate_by_fields(lots, "lot_id"),
            lambda lot: _build_row(
                schema, lot.getField, **_resolve_lot_outcome(indexes, lot["lot_id"])
            ),
        ),
    )


@cache
def _build_notices() -> Column:
    return array(
        _build_row(
            STORED_TABLES["notices"],
            col,
            notice_type=col("root"),
            source_file=file_name(),
        )
    )


@cache
def _lots() -> Column:
    return _with_outcomes(col("lot_elements"), STORED_TABLES["lots"])


@cache
def _build_detailed_lots() -> Column:
    return _with_outcomes(
        col("lot_elements"),
        extend_schema(
            STORED_TABLES["lots"], **dict.fromkeys(_LOT_DETAILS_LAYOUT, TEXT)
        ),
    )


@cache
def _build_lot_results() -> Column:
    return _with_outcomes(
        F.filter("results", lambda result: result["lot_id"].isNotNull()),
        _LOT_RESULTS_SCHEMA,
    )


@cache
def _build_award_criteria() -> Column:
    def build_lot_criteria(lot: Column) -> Column:
        return transform(
            lot["criteria"],
            lambda criterion, position: _build_row(
                STORED_TABLES["award_criteria"],
                criterion.getField,
                lot_id=lot["lot_id"],
                criterion_index=position.cast("bigint"),
            ),
        )

    return deduplicate_by_fields(
        flatten(transform("lot_terms", build_lot_criteria)), "lot_id", "criterion_index"
    )


@cache
def _build_organizations() -> Column:
    return transform(
        deduplicate_by_fields(col("organization_elements"), "org_ref"),
        lambda organization: _build_row(
            STORED_TABLES["organizations"], organization.getField
        ),
    )


# Maps each table to the XML fields it needs and the builder for its array of rows. The expressions are
# large, so each is built once and reused for every batch.
_TABLES: Mapping[str, tuple[Layout, Callable[[], Column]]] = {
    "notices": (_NOTICE_LAYOUT, _build_notices),
    "lots": (
        {
            "lot_elements": ArrayField("//ProcurementProjectLot", _LOT_LAYOUT),
            **_OUTCOME_LAYOUT,
        },
        _lots,
    ),
    "detailed_lots": (
        {
            "lot_elements": ArrayField(
                "//ProcurementProjectLot", {**_LOT_LAYOUT, **_LOT_DETAILS_LAYOUT}
            ),
            **_OUTCOME_LAYOUT,
        },
        _build_detailed_lots,
    ),
    "lot_results": (_OUTCOME_LAYOUT, _build_lot_results),
    "award_criteria": (
        {
            "lot_terms": ArrayField(
                "//ProcurementProjectLot",
                {
                    "lot_id": "ID",
                    "criteria": ArrayField(
                        "//SubordinateAwardingCriterion", _CRITERION_LAYOUT
                    ),
                },
            )
        },
        _build_award_criteria,
    ),
    "organizations": (
        {
            "organization_elements": ArrayField(
                "//Organizations/Organization", _ORGANIZATION_LAYOUT
            )
        },
        _build_organizations,
    ),
}


def shred(files_df: DataFrame, *tables: str, fetch: FetchFn | None = None) -> DataFrame:
    """Parse each XML file in ``files_df`` into one row, with an array of rows for each requested table.

    Besides the stored tables, ``tables`` accepts ``lot_results``, which exposes each reference from a lot to its
    winner, and ``detailed_lots``, to be requested instead of ``lots`` to include the additional CPV code.
    A file that can't be parsed into a notice gets a ``reason`` and a ``detail``, and its arrays are null.
    ``fetch`` reads the files that are listed without their content.
    """
    layout = {NOTICE_ID: _PUBLICATION_ID_PATH}
    for table in tables:
        layout |= _TABLES[table][0]
    is_malformed = col("fault").isNotNull()
    is_valid = col(NOTICE_ID).isNotNull()
    missing_id_message = format_string(
        "<%s> has no NoticePublicationID with a value", "root"
    )
    return read_xml(files_df.filter(is_notice_file()), layout, fetch).select(
        "path",
        file_name().alias("source_file"),
        when(is_malformed, MALFORMED).when(~is_valid, MISSING_ID).alias("reason"),
        when(~is_valid, coalesce("fault", missing_id_message)).alias("detail"),
        *(when(is_valid, _TABLES[table][1]()).alias(table) for table in tables),
    )


def explode_table_rows(
    shredded_df: DataFrame, table: str, *passthrough_columns: str
) -> DataFrame:
    """Explode one table's array into rows, keeping each file's ``path`` and ``passthrough_columns``."""
    # With a plain ``inline``, Spark would evaluate each array two more times just to check whether it is empty.
    return shredded_df.select("path", *passthrough_columns, inline_outer(table)).filter(
        col(NOTICE_ID).isNotNull()
    )


def get_rejected_files(shredded_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the files that produced no notice, with their rejection reasons."""
    return shredded_df.filter(col("reason").isNotNull()).select(
        *REJECTED_FILES.names, *passthrough_columns
    )


def tagged_records(shredded_df: DataFrame) -> DataFrame:
    """Combine all stored tables' rows and all errors into records of ``path``, ``table_name`` and JSON ``data``."""

    def tag_rows(table: str, rows: Column | str) -> Column:
        return transform(
            rows,
            lambda row: struct(
                lit(table).alias("table_name"), to_json_record(row).alias("data")
            ),
        )

    records = concat(*(tag_rows(table, table) for table in STORED_TABLES))
    error = tag_rows(ERROR_TAG, array(struct(col("path").alias("source"), "reason")))
    return shredded_df.select("path", inline(coalesce(records, error)))


def parse_tagged_records(records_df: DataFrame, table: str) -> DataFrame:
    """Deserialize one stored table's rows from the output of :func:`tagged_records`."""
    parsed_df = records_df.filter(col("table_name") == table).withColumn(
        "row", from_json("data", STORED_TABLES[table])
    )
    return parsed_df.select("path", "row.*")


def count_rows_per_file(shredded_df: DataFrame) -> DataFrame:
    """Replace each stored table's array with its row count, keeping one row per file."""
    return shredded_df.withColumns(
        {table: coalesce(array_size(table), lit(0)) for table in STORED_TABLES}
    )


def summarize_by_folder(file_counts_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_rows_per_file` by folder."""
    return file_counts_df.groupBy(parent_folder().alias("folder")).agg(
        count("*").alias("files"),
        count_if(col("reason") == MALFORMED).alias("malformed"),
        count_if(col("reason") == MISSING_ID).alias("without_id"),
        *(F.sum(table).alias(table) for table in STORED_TABLES),
    )
