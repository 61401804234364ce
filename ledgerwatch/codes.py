"""Bank reference codes, as they appear in the source feeds."""


def _parse_codes(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Posting direction (dr_flg).
CREDIT = "0"
DEBIT = "1"

# Posting function codes for inflows, outgoing transfers and ATM withdrawals.
INFLOW = _parse_codes(
    "A401 A403 A503 B403 B415 B425 B437 BB02 1520 5502 5506 5509 1226 1462 1463 1446 1448 E446 "
    "E448 E457 E459 E460 E462 E472 E473 E438 14A1 14A3 14AL 14H1 14H8 14X5 E476 E480 E482 E484"
)
TRANSFER_OUT = _parse_codes(
    "A401 A402 14AL B411 B402 B422 B432 14A1 14A2 BB11 14H1 14H2 14H3 14H5 14H6 14H7 14H8 B427 "
    "1448 1449 1446 1447 E446 E447 E448 E482 E449 E483 E457 E484 E458 E485 E460 E461 E470 E472 "
    "E473 E476 E480 B471 B481 B491 B4A1 14X5 14X6 14X3"
)
ATM = _parse_codes("A501 A502 B505")
CASH = _parse_codes("A501 B505")
OUTFLOW = TRANSFER_OUT | ATM | {"1506"}
MACHINE = _parse_codes("A501 A502 A503 B505 B415")

# Function code and memo of a test deposit, the credit code excluded from the virtual-account rules,
# and the posting type excluded from the first-hop list.
PROBE_DEPOSIT = "1226"
PROBE_MEMO = "A"
UNCOUNTED_CREDIT = "1419"
UNTRACED_TYPE = "10"

# The control list uses slightly different inflow and transfer codes.
CONTROL_INFLOW = INFLOW - {"E476"} | _parse_codes("1438 14X7 14X1 B418")
CONTROL_TRANSFER = TRANSFER_OUT - _parse_codes(
    "14H3 14H5 14H6 14H7 E470 E476"
) | _parse_codes("D462 D463")

# Transfers that identify a counterparty, used for fund tracing.
HOP = _parse_codes(
    "14V1 0410 5502 5506 A401 A403 A503 A428 14H1 14H3 14H8 14A1 14A3 14AK 14AL E438 E446 E448 E482 "
    "E457 E484 E459 E460 E462 E471 E472 E473 E476 E480 14AF 14X5 14X7 14X1 1438 1446 1448 1479"
)

# Posting names: the reversal marker character, a government payout, and a transfer between own passbook accounts.
REVERSAL_MARK = "沖"
GOVERNMENT_PAYOUT = "行政院發"
PASSBOOK_MOVE = "轉存簿"

# Function codes and posting names of reversed transfers.
REVERSED_TRANSFER = _parse_codes("B402 B411 B422 B432 B471 B481 B491 B4A1 BB11")
REVERSED_TRANSFER_NAMES = _parse_codes(
    "跨行沖轉 行動沖轉 沖i郵箱 沖銷貨款 沖跨付款 沖網跨行 語音沖轉 沖網跨轉 沖定網跨 沖銷跨轉"
)

# Bank codes. Postings may leave this bank's own code blank.
OWN_BANK = "700"
OWN_BANK_IDS = frozenset({OWN_BANK, ""})
VIRTUAL_ACCOUNT_BANK = "805"
PARTNER_BANK = "822"

# Account maintenance function codes, and the memo that marks a control event as a release.
WARNING_SET_EVENT = "1666"
CONTROL_SET_EVENT = "1681"
CONTROL_CHANGED_EVENT = "1679"
RELEASE_MEMO = "RELEASE"
RISK_EVENT = _parse_codes("1604 1605 1663 1687 166A 166B 1601 0348 0349 1603 1673")
RISK_EVENT_WITHOUT_MEMO = "1603"

# Online login function codes.
APP_LOGIN = _parse_codes("NB90T1 NB9010")
WEB_LOGIN = APP_LOGIN | _parse_codes(
    "NB90T1_ActLink NB90T1_EDDA NB9010_ActLink NB9010_EDDA"
)

# Account statuses, the warning flag, and the status suffix for accounts under derived control.
WARNED = "B"
CONTROLLED = "C"
FROZEN = _parse_codes("A F")
CLOSED = _parse_codes("3 4 8 9 G")
RESTRICTED = frozenset({WARNED, CONTROLLED})
INACTIVE = CLOSED | RESTRICTED
NORMAL = _parse_codes("1 2 5 6 7") | {""}
MARKED_FLAG = "B"
DERIVED_SUFFIX = "(衍管)"

# Occupation codes, the domestic country code, and the interest plans of payroll accounts.
MIGRANT_WORKER = "73"
STUDENT = "50"
DOMESTIC_COUNTRY_CODE = "TW"
PAYROLL_PLANS = _parse_codes("3 4 6 8")

# Control reasons that indicate dormancy. Escalation and triage use different wording for the last one.
ESCALATION_DORMANCY = _parse_codes(
    "小額帳戶久未往來 短期未往來小額帳戶 外籍帳戶久未往來 外籍帳戶短期久未往來"
)
TRIAGE_DORMANCY = _parse_codes(
    "小額帳戶久未往來 短期未往來小額帳戶 外籍帳戶久未往來 外籍帳戶短期未往來"
)
