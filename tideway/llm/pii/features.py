"""Feature extraction for candidate PII spans: kind, format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql.functions import array, length, lit, lower, regexp_count

from tideway.llm.pii.patterns import CANDIDATE_PATTERNS, extract_digits, passes_luhn

_COUNT_PATTERNS = (
    r"\d",
    r"[a-z]",
    r"[A-Z]",
    r"[g-zG-Z]",
    r" ",
    r"-",
    r"\.",
    r"/",
    r":",
    r"\d+",
)
_FORMAT_PATTERNS = (
    r"^[+(0]",
    r"^[A-Z]{2}\d\d[A-Z\d ]+$",
    r"^\d{4}(?:[ -]?\d{4}){3}$",
    r"^\d{3}[ -]\d\d[ -]\d{4}$",
    r"(?<!\d)\d{3}\W{1,2}\d{3}\W\d{4}$",
    r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})",
    r"^(?:A[KS]IA[A-Z\d]{16}$|gh[pos]_|sk[-_]|xox[bp]-)",
    r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)$",
)
# Keywords that precede, in order: a secret, phone number, account number, SSN, date of birth,
# street address, email address and non-PII identifier.
_LEFT_CONTEXT_PATTERNS = (
    r"(?:token|secret|passw(?:or)?d|pwd|key|bearer)(?: is)?\W{0,12}$",
    r"\b(?:tel|phone|call|mobile|fax|cell)\b\D{0,14}$",
    r"\b(?:account|acct|iban|card|visa)\b\D{0,14}$",
    r"\b(?:ssn|social security|taxpayer)\b\D{0,14}$",
    r"\b(?:born|birth|birthday|dob)\b\D{0,8}$",
    r"\b(?:lives|address|ship to|resides)\b\D{0,8}$",
    r"\b(?:e?mail|write|contact|reach)\b\D{0,14}$",
    r"\b(?:order|invoice|isbn|tracking|serial|part|ticket|version|build|commit|sha\d*|md5|checksum"
    r"|uuid|timestamp)\b\D{0,10}$",
    r"""[=:] ?["']?$""",
    r"[$€£#/]$",
    r"\d[.,-]$",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^ ?(?:km|kg|bytes|people|views|dollars|euros|usd|eur)\b",
    r"^[.,-]\d",
    r"^\.\w",
)


def extract_features(match: Column) -> Column:
    """Return the integer feature array for a match from ``find_matches``."""
    value = match["value"]
    before = lower(match["before"])
    after = lower(match["after"])
    kinds = dict.fromkeys(pattern.kind for pattern in CANDIDATE_PATTERNS)
    features = [
        *(match["kind"] == kind for kind in kinds),
        length(value),
        (length(value) < 40) & passes_luhn(extract_digits(value)),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_PATTERNS),
        *map(value.rlike, _FORMAT_PATTERNS),
        *map(before.rlike, _LEFT_CONTEXT_PATTERNS),
        *map(after.rlike, _RIGHT_CONTEXT_PATTERNS),
    ]
    return array(*(feature.cast("int") for feature in features))
