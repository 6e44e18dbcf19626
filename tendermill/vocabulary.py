"""Procurement domain constants shared across jobs."""

NOTICE_ID = "notice_publication_id"
LOT_KEY = (NOTICE_ID, "lot_id")

# Notice types: an open call for bids, its outcome, and an early announcement (PIN).
TENDER = "ContractNotice"
AWARD = "ContractAwardNotice"
ANNOUNCEMENT = "PriorInformationNotice"

# The status of a lot whose winner has been chosen.
WINNER_SELECTED_STATUS = "selec-w"

# The CPV divisions that make up the IT market.
IT_DIVISIONS = {"30": "Computing Equipment", "48": "Software", "72": "IT Services"}

# Inclusive upper bounds on the bid count for low and medium competition.
LOW_COMPETITION_MAX_BIDS = 2
MEDIUM_COMPETITION_MAX_BIDS = 7
