"""Feed parameters: the fixed staging layout, header aliases and labels.

These are the values a monthly emergency-care return uses.  Every operator
takes them as defaults, so another periodic snapshot feed can pass its own.
"""

from __future__ import annotations

# The 22 source headers of a monthly return, exact text and file order, each
# paired with the canonical column name it is staged under and its length
# limit in characters.
SOURCE_COLUMNS: list[tuple[str, str, int]] = [
    ("Period", "period", 50),
    ("Org Code", "org_code", 50),
    ("Parent Org", "parent_org", 255),
    ("Org name", "org_name", 255),
    ("A&E attendances Type 1", "att_type1", 50),
    ("A&E attendances Type 2", "att_type2", 50),
    ("A&E attendances Other A&E Department", "att_other", 50),
    ("A&E attendances Booked Appointments Type 1", "booked_type1", 50),
    ("A&E attendances Booked Appointments Type 2", "booked_type2", 50),
    ("A&E attendances Booked Appointments Other Department", "booked_other", 50),
    ("Attendances over 4hrs Type 1", "over4h_type1", 50),
    ("Attendances over 4hrs Type 2", "over4h_type2", 50),
    ("Attendances over 4hrs Other Department", "over4h_other", 50),
    ("Attendances over 4hrs Booked Appointments Type 1", "over4h_booked_type1", 50),
    ("Attendances over 4hrs Booked Appointments Type 2", "over4h_booked_type2", 50),
    ("Attendances over 4hrs Booked Appointments Other Department", "over4h_booked_other", 50),
    ("Patients who have waited 4-12 hs from DTA to admission", "dta_wait_4_12h", 50),
    ("Patients who have waited 12+ hrs from DTA to admission", "dta_wait_12h_plus", 50),
    ("Emergency admissions via A&E - Type 1", "emerg_adm_type1", 50),
    ("Emergency admissions via A&E - Type 2", "emerg_adm_type2", 50),
    ("Emergency admissions via A&E - Other A&E department", "emerg_adm_other", 50),
    ("Other emergency admissions", "other_emerg_adm", 50),
]

SOURCE_HEADERS: list[str] = [h for h, _, _ in SOURCE_COLUMNS]
COLUMNS: list[str] = [c for _, c, _ in SOURCE_COLUMNS]
LENGTH_LIMITS: dict[str, int] = {c: n for _, c, n in SOURCE_COLUMNS}
MEASURES: list[str] = COLUMNS[4:]

# Derived measure groups used by the reports.
ATTENDANCES = ["att_type1", "att_type2", "att_other"]
OVER_4H = ["over4h_type1", "over4h_type2", "over4h_other"]
ADMISSIONS = ["emerg_adm_type1", "emerg_adm_type2", "emerg_adm_other", "other_emerg_adm"]
WAITS_12H = ["dta_wait_12h_plus"]

# Header aliases of the audit's three identity roles (code, name, parent).
ROLE_ALIASES: dict[str, list[str]] = {
    "code": ["org code", "orgcode", "org_code", "org-code"],
    "name": ["org name", "orgname", "org_name", "org-name"],
    "parent": ["parent name", "parent org", "parentorg", "parent_org", "parent org name", "parentorgname"],
}
ROLE_COLUMNS = {"code": "org_code", "name": "org_name", "parent": "parent_org"}

# English month names, January first; a period must spell one in full.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Characters stripped from both ends of a value before comparing it: every
# Unicode white-space character (tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space) and the four information separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TOTAL_LABEL = "TOTAL"
CSV_SUFFIX = ".csv"
OPEN_END = "9999-12-31"
ABSENT_MONTHS = 2

# Texts that stand for a missing value in delivered CSV files.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
               "NULL", "NaN", "None", "n/a", "nan", "null"]

# Why a dimension version opened, in surrogate-key order.
REASON_CHANGE = "Attribute change"
REASON_NEW = "New provider"
REASON_REAPPEARED = "Reappeared"
REASON_ORDER = [REASON_CHANGE, REASON_NEW, REASON_REAPPEARED]

# Audit report labels.
STATUS_RECODED = "Recoded"
STATUS_AMBIGUOUS = "Recoded (ambiguous match — check by eye)"
STATUS_NAME = "Org name changed"
STATUS_PARENT = "Parent name changed"
STATUS_BOTH = "Org name and parent name changed"
STATUS_ADDED = "Added"
STATUS_REMOVED = "Removed"
STATUS_RETURNED = "Removed then reappeared"
STATUS_REUSED = "Reappeared with different identity (possible code reuse)"

SUMMARY_CATEGORIES = ["Recoded", "Renamed or reparented", "Added", "Removed", "Removed then reappeared"]

# Rejection reasons of staging, in the order the checks run.
CHECK_UNKNOWN_COLUMN = "unknown column"
CHECK_TOO_LONG = "too long"
CHECK_TOTALS = "totals lines"
CHECK_PERIODS = "periods"
CHECK_REPORT_MONTH = "report month"
CHECK_CLAIMED_MONTH = "claimed month"
CHECK_ORDER = [CHECK_UNKNOWN_COLUMN, CHECK_TOO_LONG, CHECK_TOTALS, CHECK_PERIODS,
               CHECK_REPORT_MONTH, CHECK_CLAIMED_MONTH]

DIM_COLUMNS = [
    "provider_key", "org_code", "parent_org", "org_name", "valid_from", "valid_to",
    "is_current", "reason_status", "load_timestamp", "last_seen_month",
]
MONTH_DIM_COLUMNS = ["month_start", "month_sequence", "calendar_year", "month_number", "month_name"]
STAGED_COLUMNS = ["file_id", "line_no", "feed"] + COLUMNS + ["report_month"]
