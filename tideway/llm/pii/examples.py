"""Annotated sentences with made-up personal data and look-alikes, for those who have no labels."""

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tideway.llm.core.expressions import nested_literal

ANNOTATED_SCHEMA = (
    "text string, personal array<struct<kind string, start int, stop int>>"
)

# Format placeholders: <d4> expands to four random digits, <x16-40> to 16 to 40 hex digits, etc.
_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "b": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
}


class _ExampleSpec(NamedTuple):
    """Value formats for a PII ``kind`` (None for negatives) and ``{}`` templates to embed them."""

    kind: str | None
    formats: tuple[str, ...]
    phrases: tuple[str, ...] = ("{}",)


_PHONE_FORMATS = (
    "(<d3>) <d3>-<d4>",
    "<d3>-<d3>-<d4>",
    "<d3>.<d3>.<d4>",
    "+<d1> (<d3>) <d3>-<d4>",
)
_LOCAL_PHONE_FORMATS = (
    "0<d2-4> <d6-8>",
    "0<d1> <d2> <d2> <d2> <d2>",
    "<d3> <d3> <d3>",
    "<d10>",
    "<d3>-<d4>",
)
_CARD_FORMATS = ("<d16>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>")
_IBAN_FORMATS = (
    "<u2><d20>",
    "<u2><d2> <d4> <d4> <d4> <d4> <d2>",
    "GB<d2> <u4> <d4> <d4> <d4> <d2>",
)
_DATE_FORMATS = ("19<d2>-0<d1>-1<d1>", "<d2>.0<d1>.19<d2>", "<d1>/<d2>/20<d2>")
_HEX_FORMATS = ("<x16-24>", "<x32>", "<x40>", "<X40>", "<x64>")
_PLAIN_NUMBER_FORMATS = ("<d6-13>", "<d9>", "<d10>")
_SECRET_ASSIGNMENT_TEMPLATES = (
    'token = "{}"',
    "password={}",
    "api_key: {}",
    "SECRET='{}'",
    "pwd: {}",
)

_EXAMPLE_SPECS = (
    _ExampleSpec("telephone", _PHONE_FORMATS),
    _ExampleSpec(
        "telephone",
        _PHONE_FORMATS + _LOCAL_PHONE_FORMATS,
        ("call me on {}", "Tel. {}", "phone: {}", "fax {}"),
    ),
    _ExampleSpec("account", _CARD_FORMATS),
    _ExampleSpec("account", _IBAN_FORMATS, ("{}", "IBAN {}")),
    _ExampleSpec(
        "account",
        (*_CARD_FORMATS, "<d8-12>"),
        ("account no. {}", "card number {}", "acct: {}"),
    ),
    _ExampleSpec("ssn", ("<d3>-<d2>-<d4>",)),
    _ExampleSpec(
        "ssn", ("<d3>-<d2>-<d4>", "<d9>"), ("SSN {}", "social security number is {}")
    ),
    _ExampleSpec(
        "birthday", _DATE_FORMATS, ("born on {}", "date of birth: {}", "DOB {}")
    ),
    _ExampleSpec(
        "device", ("<x2>:<x2>:<x2>:<x2>:<x2>:<x2>", "2<x3>:<x3-4>:<x4>::<x4>:<x2-4>")
    ),
    _ExampleSpec(
        "street",
        (
            "<d1-4> <u1><l3-8> Street",
            "<d1-4> <u1><l3-8> <u1><l3-6> Road",
            "<d2-5> <u1><l4> Ave",
        ),
        ("{},", "lives at {} with", "ship to {},"),
    ),
    _ExampleSpec(
        "secret",
        (*_HEX_FORMATS, "<a20-48>"),
        (*_SECRET_ASSIGNMENT_TEMPLATES, "Bearer {}", "the key is {}"),
    ),
    _ExampleSpec(
        "secret",
        ("<a8-15>", "<l5-9><d1-4>", "<l8-18>", "<x18>"),
        _SECRET_ASSIGNMENT_TEMPLATES,
    ),
    _ExampleSpec(
        "secret",
        ("AKIA<b16>", "AKIA<u16>", "ghp_<a36>", "sk-<a32-48>", "xoxb-<d12>-<a24>"),
    ),
    _ExampleSpec(
        "mailbox",
        (
            "<l3-8> at <l4-8> dot com",
            "<l3>.<l5> [at] <l6> [dot] org",
            "<l4><d2>(at)<l5>(dot)de",
        ),
        ("{}", "write to {}", "email {}"),
    ),
    _ExampleSpec(
        None,
        (
            *_CARD_FORMATS,
            *_PLAIN_NUMBER_FORMATS,
            "<d3>-<d3>-<d4>",
            "<d3>-<d2>-<d4>",
            "978-<d1>-<d3>-<d5>-<d1>",
        ),
        (
            "order {}",
            "invoice no. {}",
            "ISBN {}",
            "tracking number {}",
            "serial: {}",
            "part #{}",
        ),
    ),
    _ExampleSpec(
        None,
        (
            *_PLAIN_NUMBER_FORMATS,
            "<d3> <d3> <d3>",
            "19<d2>-20<d2>",
            "<d2-4>.<d4-16>",
            "<d20-30>",
        ),
    ),
    _ExampleSpec(
        None,
        (*_PLAIN_NUMBER_FORMATS, "<d2> <d3> <d3>", "<d16>"),
        ("${}", "{} people", "{} bytes"),
    ),
    _ExampleSpec(None, _DATE_FORMATS, ("{}", "posted on {}", "updated: {}")),
    _ExampleSpec(
        None, ("<d2>:<d2>:<d2>", "<d1>:<d2>:<d2>", "<d1>:<d1>:<d1>"), ("{}", "at {}")
    ),
    _ExampleSpec(
        None, ("<d1-4> <u1><l3-8> <u1><l3-8>", "<d4> <u1><l5> <u1><l2-6> <u1><l4>")
    ),
    _ExampleSpec(
        None,
        (*_HEX_FORMATS, "<x8>-<x4>-<x4>-<x4>-<x12>"),
        ("{}", "commit {}", "sha1: {}", "md5={}"),
    ),
    _ExampleSpec(
        None,
        ("<l6-30>", "<u1><l5-12>", "<u6-24>", "<d6-10>"),
        ("note: {}", 'name="{}"', "x = {}"),
    ),
    _ExampleSpec(
        None,
        ("//<l5-9>.com/<l4-9>/<d2-8>/<l9>", "<l6-9>_<l6-9>_v<d1>", "<l12-24><d1-2>"),
        ("{}", "https:{}", "{}.html"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``ANNOTATED_SCHEMA`` rows, each with one value surrounded by random words.

    The output is deterministic for a given seed.
    """
    rng = random.Random(seed)
    rows = [
        _generate_example(_EXAMPLE_SPECS[i % len(_EXAMPLE_SPECS)], rng)
        for i in range(count)
    ]
    return spark.range(1).select(
        inline(nested_literal(rows, f"array<struct<{ANNOTATED_SCHEMA}>>"))
    )


def _generate_example(spec: _ExampleSpec, rng: random.Random) -> dict:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    def render_random_format(*formats: str) -> str:
        return re.sub(
            r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, rng.choice(formats)
        )

    prefix, suffix = rng.choice(spec.phrases).split("{}")
    before = (
        render_random_format("", "<l2-9> <l2-9> ", "<l2-9>, ", "<l2-9>.\n") + prefix
    )
    value = render_random_format(*spec.formats)
    after = suffix + render_random_format("", " <l2-9> <l2-9>", ", <l2-9>", ".", "!\n")
    span = {"kind": spec.kind, "start": len(before), "stop": len(before + value)}
    return {"text": before + value + after, "personal": [span] if spec.kind else []}
