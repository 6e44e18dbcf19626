"""Edge-case test data. All names, IDs and deliberately malformed text are synthetic."""

import random
from datetime import UTC, datetime

from tendermill.sources.schemas import SOURCE_TABLES, STORED_TABLES
from tests.support import Rows, read_rows

LANDED_AT = datetime(2026, 6, 1, tzinfo=UTC)
_NON_NULL_COLUMNS = (
    "notice_publication_id",
    "notice_type",
    "source_file",
    "criterion_index",
)


def notice_xml(
    notice_id: str,
    body: str = "",
    issued: str = "2026-05-20Z",
    root: str = "ContractNotice",
) -> str:
    header = f"<IssueDate>{issued}</IssueDate><NoticePublicationID>{notice_id}</NoticePublicationID>"
    return f"<{root}>{header}{body}</{root}>"


def lot_xml(lot_id: str, name: str = "", amount: str = "", terms: str = "") -> str:
    return f"""<ProcurementProjectLot><ID>{lot_id}</ID>{terms}<ProcurementProject><Name>{name}</Name><Name>other</Name>
        <MainCommodityClassification><ItemClassificationCode>72200000</ItemClassificationCode>
        </MainCommodityClassification><RequestedTenderTotal>
        <EstimatedOverallContractAmount currencyID=" EUR ">{amount}</EstimatedOverallContractAmount>
        </RequestedTenderTotal></ProcurementProject></ProcurementProjectLot>"""


def _criteria_xml(*weights: str) -> str:
    parts = [
        f"<X><ParameterNumeric>{weight}</ParameterNumeric></X>" if weight else ""
        for weight in weights
    ]
    return "".join(
        f"<Y><SubordinateAwardingCriterion>{part}</SubordinateAwardingCriterion></Y>"
        for part in parts
    )


def _lot_result_xml(
    lot_id: str, status: str, tender_ids: tuple[str, ...], *statistics: tuple[str, str]
) -> str:
    tender_refs = "".join(
        f"<LotTender><ID>{tender_id}</ID></LotTender>" for tender_id in tender_ids
    )
    statistics_xml = "".join(
        f"<ReceivedSubmissionsStatistics><StatisticsCode>{code}</StatisticsCode>"
        f"<StatisticsNumeric>{value}</StatisticsNumeric></ReceivedSubmissionsStatistics>"
        for code, value in statistics
    )
    lot_ref = f"<TenderLot><ID>{lot_id}</ID></TenderLot>"
    return f"<LotResult><TenderResultCode>{status}</TenderResultCode>{tender_refs}{statistics_xml}{lot_ref}</LotResult>"


def _link_xml(tag: str, element_id: str, child_tag: str, *child_ids: str) -> str:
    children = "".join(
        f"<{child_tag}><ID>{child_id}</ID></{child_tag}>" for child_id in child_ids
    )
    return f"<{tag}><ID>{element_id}</ID>{children}</{tag}>"


def _organization_xml(org_ref: str, name: str) -> str:
    party_xml = f"<PartyIdentification><ID>{org_ref}</ID></PartyIdentification>"
    party_xml += f"<PartyName><Name>{name}</Name></PartyName>"
    return f"<Organization><Company>{party_xml}</Company></Organization>"


_COMPLEX_AWARD_XML = "".join(
    [
        "<Deep><NoticeResult><TotalAmount currencyID=' '>1e3</TotalAmount>",
        _lot_result_xml(
            "A",
            "clos-nw",
            ("T1", "T2"),
            ("tenders", "4"),
            ("tenders", "n/a"),
            ("t-sme", "9"),
        ),
        _lot_result_xml("A", "", ("",), ("Tenders", "8")),
        _lot_result_xml("B", "selec-w", ("T2",), ("tenders", "-2.9")),
        _lot_result_xml("C", "selec-w", ("T9",), ("tenders", "3"), ("tenders", "1e19")),
        _lot_result_xml(
            "absent", "selec-w", ("T1",), ("tenders", "5"), ("tenders", "1e999")
        ),
        _lot_result_xml("", "selec-w", ("T1",)),
        _link_xml("LotTender", "T1", "TenderingParty", "P2"),
        _link_xml("LotTender", "T1", "TenderingParty", "P1"),
        _link_xml("LotTender", "T1", "TenderingParty"),
        "</NoticeResult></Deep><NoticeResult>",
        _link_xml("LotTender", "T2", "TenderingParty", "P9"),
        _link_xml("TenderingParty", "P1", "Tenderer", "ORG-1", "ORG-2"),
        "</NoticeResult><Organizations>",
        _organization_xml("ORG-1", "First  <!-- note -->Firm"),
        _organization_xml("ORG-1", "Second Firm"),
        _organization_xml("", "No Ref &amp; Co"),
        _organization_xml(" ", "Also No Ref"),
        "</Organizations><ContractingParty/><ContractingParty><Party><PartyIdentification><ID>ORG-1</ID>",
        "</PartyIdentification></Party></ContractingParty>",
        lot_xml("A", "<![CDATA[ <a> & b ]]>", "12,5", _criteria_xml("60%", "")),
        lot_xml("A", "repeated", "1", _criteria_xml("1", "2", ".5")),
        f"<Wrapper>{lot_xml('B', ' ', '+5.')}</Wrapper>",
        lot_xml("C", "caf&#233;", "NaN"),
        lot_xml("", "no id", "1_000", _criteria_xml("7")),
        lot_xml("", "no id again", "2", _criteria_xml("8", "9d")),
    ]
)


def large_award_xml(n_lots: int) -> str:
    """Build an award notice in which lot ``Ln`` received ``n`` bids and was won by ``ORG-n``."""
    results = "".join(
        _lot_result_xml(f"L{n}", "selec-w", (f"T{n}",), ("tenders", str(n)))
        + _link_xml("LotTender", f"T{n}", "TenderingParty", f"P{n}")
        + _link_xml("TenderingParty", f"P{n}", "Tenderer", f"ORG-{n}")
        for n in range(n_lots)
    )
    body = f"<NoticeResult>{results}</NoticeResult>" + "".join(
        lot_xml(f"L{n}") for n in range(n_lots)
    )
    return notice_xml("huge", body, root="ContractAwardNotice")


_TOP_LEVEL_ELEMENTS = (
    "NoticeResult",
    "ProcurementProjectLot",
    "Organizations",
    "NoticeSubType",
    "Wrapper",
)
_CHILD_ELEMENTS = {
    "Wrapper": _TOP_LEVEL_ELEMENTS,
    "NoticeSubType": ("SubTypeCode", "NoticeSubType"),
    "NoticeResult": (
        "LotResult",
        "LotResult",
        "LotTender",
        "TenderingParty",
        "TotalAmount",
        "NoticeResult",
    ),
    "LotResult": (
        "TenderLot",
        "TenderLot",
        "LotTender",
        "TenderResultCode",
        "ReceivedSubmissionsStatistics",
    ),
    "ReceivedSubmissionsStatistics": ("StatisticsCode", "StatisticsNumeric"),
    "LotTender": ("ID", "TenderingParty"),
    "TenderingParty": ("ID", "Tenderer"),
    "ProcurementProjectLot": (
        "ID",
        "SubordinateAwardingCriterion",
        "ProcurementProject",
        "Wrapper",
    ),
    "ProcurementProject": ("Name", "Description"),
    "SubordinateAwardingCriterion": (
        "Description",
        "ParameterNumeric",
        "SubordinateAwardingCriterion",
    ),
    "Organizations": ("Organization", "Organization", "Organizations"),
    "Organization": ("Company",),
    "Company": ("PartyIdentification", "WebsiteURI"),
    **dict.fromkeys(("TenderLot", "Tenderer", "PartyIdentification"), ("ID",)),
}


def random_notice_xml(seed: int) -> str:
    """Generate a notice with randomly repeated, nested and missing elements, using few IDs so they often collide."""
    rng = random.Random(seed)

    def build_element(tag: str, depth: int) -> str:
        if tag in _CHILD_ELEMENTS and depth:
            children = rng.choices(_CHILD_ELEMENTS[tag], k=rng.randint(0, 5))
            return f"<{tag}>{''.join(build_element(child, depth - 1) for child in children)}</{tag}>"
        return f"<{tag}>{rng.choice(['1', '1', ' 2.5 ', 'tenders', ''])}</{tag}>"

    return notice_xml(
        f"jumbled-{seed}",
        "".join(build_element(tag, 5) for tag in rng.choices(_TOP_LEVEL_ELEMENTS, k=8)),
    )


EDGE_CASE_FILES = {
    "landing/ojs=202600100/tangled.xml": notice_xml(
        "odd-award", _COMPLEX_AWARD_XML, root="ContractAwardNotice"
    ),
    "landing/ojs=202600100/marked.xml": "﻿<?xml version='1.0' encoding='UTF-8'?>"
    + notice_xml("odd-marked"),
    "landing/prefixed.xml": "<a:Form xmlns:a='urn:a'><a:NoticePublicationID> p </a:NoticePublicationID></a:Form>",
    "landing/ojs=202600100/empty.xml": "",
    "landing/ojs=202600100/two_roots.xml": notice_xml("odd-1") + "<More/>",
    "landing/ojs=202600100/trailing.xml": notice_xml("odd-2") + " and more",
    "landing/ojs=202600100/ampersand.xml": notice_xml("odd-3", "<Name>R&D</Name>"),
    "landing/ojs=202600100/outside.xml": "<!DOCTYPE a [<!ENTITY e SYSTEM 'file:///nowhere'>]>"
    + notice_xml("&e;"),
    "landing/ojs=202600100/blank_id.xml": notice_xml(
        " ", "<NoticePublicationID>second</NoticePublicationID>"
    ),
    "landing/ojs=202600100/only_id.xml": "<NoticePublicationID>odd-4</NoticePublicationID>",
    "landing/ojs=202600100/shouting.XML": notice_xml("odd-5"),
    "landing/ojs=202600100/twice.xml": "<cut",
    "landing/ojs=202600101/twice.xml": notice_xml(
        "odd-twice", lot_xml("L1", "taken", "10")
    ),
    "landing/ojs=202600102/deeper/twice.xml": notice_xml(
        "odd-twice", lot_xml("L1", "late") + lot_xml("L2", "extra")
    ),
    "landing/ojs=latest/moved.xml": notice_xml(
        "edge-0", lot_xml("L9", "added", "5"), issued="2026-05-29"
    ),
    "landing/ojs=latest/adopts.xml": notice_xml("edge-orphan", issued="2024-03-03"),
    "landing/xojs=202700001/ojs=202700002": "not a notice",
    "no_folder.xml": notice_xml("odd-bare"),
}


def files(contents: dict[str, str]) -> Rows:
    return [
        {"path": path, "modified_at": LANDED_AT, "content": content}
        for path, content in contents.items()
    ]


def _boundary_rows() -> dict[str, Rows]:
    dates = [
        "2026-05-01Z",
        "2026-05-01-5:00",
        "2026-02-30",
        " 2026-05-01",
        "2026-05-01\n",
        "2026-5-1",
    ]
    dates += ["", None, "1500-03-01"]
    times = [
        "12:00:00Z",
        "23:59:59-18:00",
        "24:00:00Z",
        "12:00:00+18:01",
        "12:00:00",
        "12:00:00.5Z",
        "12:00:00+1:00",
    ]
    values = [
        0.0,
        -1.0,
        0.5,
        50_000.0,
        200_000.0,
        500_000.0,
        1e6,
        5e6,
        1_235_000.0,
        900_000_002.5,
        None,
    ]
    cpv_codes = ["72", "7", "", "48600000", "72200000", "30", None]
    notice_types = ["ContractNotice", "ContractAwardNotice", "PriorInformationNotice"]
    org_names = ["Zeta", "zeta", "Z eta", "Straße", "STRASSE", "ｚ", "\U0001d4cf", ""]
    tables: dict[str, Rows] = {"notices": [], "lots": [], "organizations": []}
    for i in range(36):
        notice_key = {"notice_publication_id": f"edge-{i}"}
        tables["notices"].append(
            notice_key
            | {"notice_type": notice_types[i % 3], "estimated_value": values[i % 11]}
            | {"issue_date": dates[i // 3 % 9], "publication_date": dates[i % 9]}
            | {
                "buyer_org_ref": f"B{i % 4}",
                "buyer_legal_type": ["", "la"][i % 2],
                "source_file": "edge.xml",
            }
            | {"procurement_procedure": ["OPEN", "open ", "open", None][i % 4]}
        )
        for org_ref, j in ((f"B{i % 4}", i), ("W", i + 3)):
            org_fields = {
                "name": org_names[j % 8],
                "country_code": ["AAA", "AAA", "", None][j // 8 % 4],
            }
            company_id = ["n/a", "ab 12-3", "AB123", "1234", None][j % 5]
            tables["organizations"].append(
                notice_key | org_fields | {"org_ref": org_ref, "company_id": company_id}
            )
        for j in range(i, i + 4):
            tables["lots"].append(
                notice_key
                | {
                    "lot_id": [None, "L1", "L1", "L2"][j % 4],
                    "name": [None, "Lot 1"][j % 2],
                    "currency": "EUR",
                }
                | {
                    "cpv_code": cpv_codes[j % 7],
                    "value": values[j % 11],
                    "tenderer_org_ref": "W",
                }
                | {
                    "submission_deadline_date": dates[j % 9],
                    "submission_deadline_time": times[j % 7],
                }
                | {"nb_tenders_received": [0, 2, 3, 7, 8][j % 5]}
                | {"procurement_type": ["services", "", "mixed Goods"][j % 3]}
            )
    tables["lots"].append(
        {
            "notice_publication_id": "edge-orphan",
            "cpv_code": "72000000",
            "tenderer_org_ref": "W",
        }
    )
    tables["organizations"].append(
        {
            "notice_publication_id": "edge-orphan",
            "org_ref": "W",
            "name": "Orphan's Winner",
        }
    )
    return tables


def edge_case_tables(data_dir: str) -> dict[str, Rows]:
    """Return the tables in ``data_dir``, shuffled, with added duplicates, conflicting versions, nulls and boundary rows."""
    rng = random.Random(7)
    tables = {name: read_rows(data_dir, name) for name in SOURCE_TABLES}
    for name in STORED_TABLES:
        rows = tables[name]
        nullable_columns = [
            column for column in rows[0] if column not in _NON_NULL_COLUMNS
        ]
        for row in rng.sample(rows, len(rows) // 3):
            null_column, swap_column = rng.sample(nullable_columns, 2)
            rows.append(
                rng.choice(
                    [
                        row,
                        row | {null_column: None},
                        row | {swap_column: rng.choice(rows)[swap_column]},
                    ]
                )
            )
        rows += _boundary_rows().get(name, [])
        rng.shuffle(rows)
    tables["notice_files"] += files(EDGE_CASE_FILES)
    invalid_date_run = {
        "run_time": "2026-13-01T00:00:00",
        "task": "t",
        "status": "FAILED",
        "message": "é\n" * 200,
    }
    tables["run_status"] += [invalid_date_run] * 2
    return tables
