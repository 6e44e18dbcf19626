"""Slow, single-process reference implementations of the jobs that can't be expressed in SQL."""

import io
import math
import re
import tarfile
import zipfile
from collections import defaultdict
from functools import cache
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tendermill.sources.schemas import TABLE_KEYS, SOURCE_TABLES, STORED_TABLES
from tests.support import Rows, read_rows, drop_columns


class ElementScope:
    """The descendants of an XML element in document order, looked up by their path of local names."""

    def __init__(self, element):
        self.below = list(self._walk(element, ""))
        self.each = cache(
            lambda path: [ElementScope(match) for match in self.elements(path)]
        )

    def _walk(self, parent, prefix):
        for child in parent.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                yield f"{prefix}/{child.localName}", child
                yield from self._walk(child, f"{prefix}/{child.localName}")

    def elements(self, path):
        any_depth = path.startswith("//")
        return [
            element
            for element_path, element in self.below
            if (
                element_path.endswith(path[1:])
                if any_depth
                else element_path == f"/{path}"
            )
        ]

    def __getitem__(self, path):
        path, _, attribute = path.partition("@")
        for element in self.elements(path)[:1]:
            leading_nodes = takewhile(
                lambda node: node.nodeType != node.ELEMENT_NODE, element.childNodes
            )
            text = "".join(
                node.data for node in leading_nodes if isinstance(node, minidom.Text)
            )
            return (
                element.getAttribute(attribute) if attribute else text
            ).strip() or None
        return None

    def number(self, path):
        text = self[path] or ""
        numeric_match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return float(text) if numeric_match and math.isfinite(float(text)) else None


def _last_non_null(values):
    return ([None] + [value for value in values if value is not None])[-1]


def first_per_key(rows: Rows, keys) -> Rows:
    first_rows = {}
    for row in rows:
        first_rows.setdefault(tuple(row[key] for key in keys), row)
    return list(first_rows.values())


def _parse_lot_result(document: ElementScope, lot_id: str | None) -> dict:
    def find_matching(tag, path, value):
        return [
            element
            for element in document.each(f"//NoticeResult/{tag}")
            if value and element[path] == value
        ]

    results = find_matching("LotResult", "TenderLot/ID", lot_id)
    statistics = [
        stat
        for result in results
        for stat in result.each("ReceivedSubmissionsStatistics")
    ]
    n_tenders = _last_non_null(
        stat.number("StatisticsNumeric")
        for stat in statistics
        if stat["StatisticsCode"] == "tenders"
    )
    tender_id = _last_non_null(result["LotTender/ID"] for result in results)
    party_id = _last_non_null(
        tender["TenderingParty/ID"]
        for tender in find_matching("LotTender", "ID", tender_id)
    )
    return {
        "lot_id": lot_id,
        "status": results[-1]["TenderResultCode"] if results else None,
        "nb_tenders_received": (
            int(n_tenders) if n_tenders is not None and abs(n_tenders) < 2**63 else None
        ),
        "tender_id": tender_id,
        "party_id": party_id,
        "tenderer_org_ref": _last_non_null(
            party["Tenderer/ID"]
            for party in find_matching("TenderingParty", "ID", party_id)
        ),
    }


def _parse_tables(root, file_name: str) -> dict[str, Rows]:
    document = ElementScope(root)
    estimate_path = (
        "ProcurementProject/RequestedTenderTotal/EstimatedOverallContractAmount"
    )
    lots = document.each("//ProcurementProjectLot")
    notice = {
        "notice_type": root.localName,
        "source_file": file_name,
        "notice_uuid": document["ID"],
        "subtype_code": document["//NoticeSubType/SubTypeCode"],
        "issue_date": document["IssueDate"],
        "publication_date": document["//PublicationDate"],
        "gazette_id": document["//GazetteID"],
        "language": document["NoticeLanguageCode"],
        "regulatory_domain": document["RegulatoryDomain"],
        "buyer_org_ref": document["ContractingParty/Party/PartyIdentification/ID"],
        "buyer_legal_type": document[
            "ContractingParty/ContractingPartyType/PartyTypeCode"
        ],
        "procurement_procedure": document["TenderingProcess/ProcedureCode"],
        "estimated_value": document.number(estimate_path),
        "estimated_currency": document[f"{estimate_path}@currencyID"],
        "total_value": document.number("//NoticeResult/TotalAmount"),
        "total_currency": document["//NoticeResult/TotalAmount@currencyID"],
    }
    lot_rows = [
        {
            "name": lot["ProcurementProject/Name"],
            "description": lot["ProcurementProject/Description"],
            "procurement_type": lot["ProcurementProject/ProcurementTypeCode"],
            "cpv_code": lot[
                "ProcurementProject/MainCommodityClassification/ItemClassificationCode"
            ],
            "value": lot.number(estimate_path),
            "currency": lot[f"{estimate_path}@currencyID"],
            "submission_deadline_date": lot[
                "TenderingProcess/TenderSubmissionDeadlinePeriod/EndDate"
            ],
            "submission_deadline_time": lot[
                "TenderingProcess/TenderSubmissionDeadlinePeriod/EndTime"
            ],
            **_parse_lot_result(document, lot["ID"]),
        }
        for lot in lots
    ]
    criteria = [
        {
            "lot_id": lot["ID"],
            "criterion_index": index,
            "criterion_type": criterion["AwardingCriterionTypeCode"],
            "description": criterion["Description"],
            "weight": criterion.number("//ParameterNumeric"),
            "weight_type": criterion["//ParameterCode"],
        }
        for lot in lots
        for index, criterion in enumerate(lot.each("//SubordinateAwardingCriterion"))
    ]
    organizations = [
        {
            "org_ref": org["Company/PartyIdentification/ID"],
            "name": org["Company/PartyName/Name"],
            "city": org["Company/PostalAddress/CityName"],
            "country_code": org["Company/PostalAddress/Country/IdentificationCode"],
            "company_id": org["Company/PartyLegalEntity/CompanyID"],
            "website": org["Company/WebsiteURI"],
        }
        for org in document.each("//Organizations/Organization")
    ]
    result_lot_ids = {
        result["TenderLot/ID"] for result in document.each("//NoticeResult/LotResult")
    } - {None}
    return {
        "notices": [notice],
        "lots": first_per_key(
            drop_columns(lot_rows, "tender_id", "party_id"), ["lot_id"]
        ),
        "lot_results": [
            _parse_lot_result(document, lot_id) for lot_id in result_lot_ids
        ],
        "award_criteria": first_per_key(criteria, ["lot_id", "criterion_index"]),
        "organizations": first_per_key(organizations, ["org_ref"]),
    }


def shred_files(files: Rows) -> dict[str, Rows]:
    """Parse XML files in path order into rows for every table and 'rejected_files'. Each row includes its path."""
    tables = defaultdict(list)
    for path, content in sorted(
        (file["path"], file["content"])
        for file in files
        if file["path"].endswith(".xml")
    ):
        file_name = path.split("/")[-1]
        try:
            root = minidom.parseString(content).documentElement
        except ExpatError:
            root = None
        # External entities are never resolved, which leaves the document incomplete.
        if root is None or (
            root.ownerDocument.doctype
            and "SYSTEM" in root.ownerDocument.doctype.internalSubset
        ):
            tables["rejected_files"].append(
                {"path": path, "source_file": file_name, "reason": "malformed xml"}
            )
        elif notice_id := ElementScope(root)["//NoticePublicationID"]:
            for table, rows in _parse_tables(root, file_name).items():
                tables[table] += [
                    {"path": path, "notice_publication_id": notice_id, **row}
                    for row in rows
                ]
        else:
            tables["rejected_files"].append(
                {"path": path, "source_file": file_name, "reason": "no publication id"}
            )
    return tables


def _read_archive(archive_bytes: bytes) -> list[tuple[str, bytes]]:
    try:
        if archive_bytes.startswith(b"PK"):
            with zipfile.ZipFile(io.BytesIO(archive_bytes)) as archive:
                return [
                    (entry.filename, archive.read(entry))
                    for entry in archive.infolist()
                ]
        with tarfile.open(fileobj=io.BytesIO(archive_bytes)) as archive:
            members = [
                (entry.name, archive.extractfile(entry).read())
                for entry in archive
                if entry.isreg()
            ]
            return members if archive.fileobj.read() else []
    except (tarfile.TarError, zipfile.BadZipFile, EOFError):
        return []


def unpack_editions(data_dir: str) -> Rows:
    """Extract the XML files from the packages of editions that aren't in the landing zone yet."""
    landed_folders = {
        folder
        for file in read_rows(data_dir, "notice_files")
        for folder in file["path"].split("/")[:-1]
    }
    files_by_path = {}
    packages = read_rows(data_dir, "edition_packages")
    for package in sorted(
        packages, key=lambda row: (row["fetched_at"], row["package_id"])
    ):
        folder = f"ojs={package['edition']}"
        for member, content in _read_archive(package["archive_bytes"]):
            if member.endswith(".xml") and folder not in landed_folders:
                path = f"landing/{folder}/{member.split('/')[-1]}"
                lineage = {
                    "edition": package["edition"],
                    "package_id": package["package_id"],
                }
                files_by_path[path] = {"path": path, "content": content, **lineage}
    return list(files_by_path.values())


def tables_after_ingest(data_dir: str, extra_files: Rows = ()) -> dict[str, Rows]:
    """Return all source tables, with the rows from pending files appended to the stored tables."""
    tables = {name: read_rows(data_dir, name) for name in SOURCE_TABLES}
    ingested_files = {notice["source_file"] for notice in tables["notices"]}
    new_rows = shred_files(
        [
            file
            for file in (*tables["notice_files"], *extra_files)
            if file["path"].split("/")[-1] not in ingested_files
        ]
    )
    accepted_paths = {
        notice["path"] for notice in first_per_key(new_rows["notices"], ["source_file"])
    }
    for name in STORED_TABLES:
        tables[name] += drop_columns(
            (row for row in new_rows[name] if row["path"] in accepted_paths), "path"
        )
    return tables


def keyed(data_dir: str) -> dict[str, Rows]:
    """Merge stored and parsed rows into the four tables, deduplicating by key and dropping rows with null keys."""
    incoming = shred_files(read_rows(data_dir, "notice_files"))
    tables = {}
    for name, keys in TABLE_KEYS.items():
        stored_rows = sorted(
            read_rows(data_dir, name),
            key=lambda row: [(value is None, value) for value in row.values()],
        )
        rows = [row | {"origin": "stored"} for row in stored_rows]
        rows += [
            row | {"origin": "inserted"} for row in drop_columns(incoming[name], "path")
        ]
        tables[name] = first_per_key(
            [row for row in rows if all(row[key] is not None for key in keys)], keys
        )
    return tables
