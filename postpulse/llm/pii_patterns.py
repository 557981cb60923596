"""Linear-time detection of PII in standard formats, using regexes and checksums."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Permissive patterns for all formats, including those only the tagger detects. Each entry pairs a
# regex for the trailing part of a value with the characters that may precede the match.
_CANDIDATE_PATTERNS = [
    (re.compile(suffix_pattern.encode()), prefix_chars.encode())
    for suffix_pattern, prefix_chars in (
        (
            r"(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
            _MAILBOX_CHARACTERS,
        ),
        (r"[0-9](?:[ ()+./-]*+[0-9]){6,}+[ ()+./-]*+", " ()+./-"),
        (r"[0-9](?<![0-9]{2})[0-9]*+(?:\[?\.\]?[0-9]++){3,}+", ""),
        (r":[0-9A-Fa-f]*+(?::[0-9A-Fa-f]*+){3,}+", string.hexdigits),
    )
]


class Span(NamedTuple):
    """A PII span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of `KINDS`."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Different kinds may overlap."""
    rules = (
        ("ip", _IP, is_ipv4),
        ("card", _CARD, is_card_number),
        ("phone", _PHONE, lambda match: 10 <= len(extract_digits(match)) <= 15),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sort_spans([*_find_emails(text), *numeric_spans])


def possible_items(content: bytes) -> list[tuple[int, int]]:
    """Return the byte ranges of all PII candidates, valid or not, with overlaps merged."""
    candidates = []
    for suffix_pattern, prefix_chars in _CANDIDATE_PATTERNS:
        cursor = 0
        for match in suffix_pattern.finditer(content):
            preceding = (
                content[cursor : match.start()].removesuffix(b" ").rstrip(prefix_chars)
            )
            candidates.append((cursor + len(preceding), cursor := match.end()))
    merged = []
    for start, end in sorted(candidates):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]", "", text)


def is_ipv4(text: str) -> bool:
    """Return whether `text` contains exactly four numbers, each at most 255."""
    octets = [octet.lstrip("0") or "0" for octet in re.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def is_card_number(text: str) -> bool:
    """Return whether `text` contains 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def luhn_sum(digits: str) -> int:
    """Return the digit sum after doubling every second digit from the right."""
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each @ to avoid trying every start in a long word."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start()
