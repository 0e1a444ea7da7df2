"""Strict format-based PII detectors, candidate span generation, and feature extraction for the PII classifier."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A half-open range [start, end) of code points."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an ASCII alphanumeric IBAN, which is 1 if the checksum is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


# Pattern and validator for each strict format. The lookbehinds don't affect the matches; they only stop the
# search from restarting at every character of a long run.
_STRICT_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}

_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# High-recall patterns. Each is tried at the start of every word, so matches can overlap.
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"))
    for kind, pattern in [
        (
            "account",
            r"[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}",
        ),
        ("account", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
        (
            "contact",
            r"\+?\(?[0-9]{1,5}\)?(?:[ ./-]\(?[0-9]{2,8}\)?){1,5}(?<=[0-9])|[0-9]{9,12}",
        ),
        (
            "contact",
            rf"(?i:[a-z0-9._%+-]{{1,64}}+{_AT_PATTERN}[a-z0-9-]{{1,63}}+(?:{_DOT_PATTERN}[a-z0-9-]{{2,63}}+){{1,4}})",
        ),
        (
            "host",
            r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}|[0-9A-Fa-f]{2}(?:-[0-9A-Fa-f]{2}){5}",
        ),
        ("host", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("identity", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        ("secret", r"(?=[A-Za-z_-]{0,255}[0-9])[A-Za-z0-9][A-Za-z0-9_-]{15,255}+"),
    ]
]

STRICT_KINDS = tuple(_STRICT_DETECTORS)
CANDIDATE_KINDS = tuple(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers or codes.
CONTEXT_KEYWORDS = {
    "account": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "iban",
        "account",
        "konto",
        "carte",
        "tarjeta",
    ),
    "contact": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "mail",
        "email",
        "contact",
        "telefon",
        "teléfono",
    ),
    "host": ("ip", "ipv6", "host", "mac", "client", "server"),
    "identity": ("ssn", "social security", "taxpayer"),
    "secret": ("token", "key", "secret", "password", "bearer", "apikey"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "isbn",
    "serial",
    "ref",
    "version",
    "commit",
    "checksum",
    "timestamp",
)

# Every PII format requires one of these tokens, and none spans a line break.
_PREFILTER_PATTERN = re.compile(r"[0-9@]|[\[(][Aa][Tt][\])]| (?:dot|DOT) ")
_KEYWORD_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])")
    for keywords in (*CONTEXT_KEYWORDS.values(), NON_PII_KEYWORDS)
]
_CONTEXT_CHARS = 32


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of the lines that may contain PII."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.end()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, end


def find_strict_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """For each strict format, find the leftmost non-overlapping matches in a line and yield the valid ones."""
    for kind, (pattern, is_valid) in _STRICT_DETECTORS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        )


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield all matches of the candidate patterns in a line, including overlapping ones."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text, start, end, overlapped=True)
        )


def features(text: str, span: Span) -> list[float]:
    """Build the classifier's feature vector for a candidate span."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + 2]
    kind_one_hot = (span.kind == kind for kind in CANDIDATE_KINDS)
    return [
        *kind_one_hot,
        *_format_features(text[span.start : span.end]),
        *_context_features(before, after),
    ]


def _format_features(value: str) -> list[float]:
    groups = re.findall("[0-9A-Za-z]+", value) or ["0"]
    digits = _extract_digits(value)
    alphanumeric = "".join(groups)
    return [
        len(value),
        len(digits),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        *map(value.count, " -.:/([+"),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        max(map(len, groups)),
        int(digits[0]) if digits else -1,
        all(group.isdigit() and int(group) <= 255 for group in groups),
        any(re.fullmatch("(19|20)[0-9]{2}", group) for group in groups),
        bool(re.fullmatch("[0-9A-Fa-f]+", alphanumeric)),
        len(digits) >= 12 and passes_luhn(digits),
        alphanumeric[0].isalpha() and iban_remainder(alphanumeric) == 1,
    ]


def _context_features(before: str, after: str) -> list[float]:
    """Return the distance to each class's nearest preceding keyword, and flags for a quoted or partial value."""
    keyword_ends = (
        [match.end() for match in pattern.finditer(before)]
        for pattern in _KEYWORD_PATTERNS
    )
    return [
        *(
            len(before) - ends[-1] if ends else 2 * _CONTEXT_CHARS
            for ends in keyword_ends
        ),
        before.endswith(('"', "'")),
        bool(re.search(r"[0-9]\)? ?$", before)),
        bool(re.search(r"[0-9a-z][./:_-]+$|[(+]$", before)),
        bool(re.match(" [0-9]", after)),
        bool(re.match("[./:_-][0-9A-Za-z:]", after)),
    ]
