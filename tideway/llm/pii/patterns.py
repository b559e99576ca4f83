"""Regex patterns for finding potential PII spans.

All run in linear time and constant stack space on any input: quantifiers are bounded or
possessive, and lookbehinds stop a failed match from being retried at each character of a long run.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


class Pattern(NamedTuple):
    """A Java regular expression with a prefilter.

    It only runs on texts that contain one of the ``clues`` substrings, or a digit if none are set.
    """

    kind: str
    regex: str
    clues: tuple[str, ...] = ()


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_ip_address(value: Column) -> Column:
    octet_regex = r"^0*+(25[0-5]|2[0-4]\d|1?\d?\d)?$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_regex))


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return length(digits).between(13, 19) & passes_luhn(digits)


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


# Patterns that count as PII regardless of context, each mapped to a validator for its matches.
BASE_PATTERNS: dict[Pattern, Callable[[Column], Column]] = {
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ): isnotnull,
    Pattern("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}"): _is_ip_address,
    Pattern("card", r"\d(?:[ -]?\d)++"): _is_card,
    Pattern("phone", r"\+\d[ ().\d-]+\d", clues=("+",)): _is_phone,
}

# Patterns for possible PII. They favor recall and may overlap; the model classifies their matches.
CANDIDATE_PATTERNS = (
    Pattern(
        "telephone", r"(?<![\w+])(?:\+\d{1,3} ?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)"
    ),
    Pattern(
        "telephone", r"(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}(?!\w)"
    ),
    Pattern("account", r"(?<!\w)\d{8,30}+(?!\w)"),
    Pattern(
        "account",
        r"(?<!\w)(?:[A-Z]{2}\d\d ?(?:[A-Z]{4} ?)?)?\d(?:[ -]?\d){11,29}+(?!\w)",
    ),
    Pattern("ssn", r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    Pattern("birthday", r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)"),
    Pattern(
        "device", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
    Pattern("street", r"\d(?<!\w\d)\d{0,4}+(?: [A-Z][a-z]{1,20}+){2,3}"),
    Pattern("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+"),
    Pattern("secret", r"A[KS]IA[A-Z\d]{16}(?!\w)", clues=("AKIA", "ASIA")),
    Pattern(
        "secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;&<>]{6,}(?<![.!?)])""", clues=("=", ":")
    ),
    Pattern(
        "mailbox",
        r"(?<![\w.])[\w.]++(?: at | ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?: dot | ?[\[(]dot[\])] ?)[\w-]++)++",
        clues=(" dot ", "[dot]", "(dot)"),
    ),
)

KINDS = list(
    dict.fromkeys(pattern.kind for pattern in (*BASE_PATTERNS, *CANDIDATE_PATTERNS))
)
