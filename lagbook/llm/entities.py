"""Detect PII in text: addresses, identifying numbers, secrets, dates of birth and names."""

import ipaddress
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from typing import NamedTuple

from lagbook.llm.names import STREET_TYPES, Recognizer, find_names, is_preceded_by_cue

# Context phrases that precede a date of birth.
_BIRTH_CUES = tuple(
    "born,born on,dob,date of birth,birth date,geboren am,geburtsdatum,né le,née le,"
    "date de naissance,nacido el,nacida el,fecha de nacimiento".split(",")
)
# Supported date formats. Ambiguous slash-separated dates are parsed month-first.
_DATE_FORMATS = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%d %B %Y", "%B %d, %Y"

# Entity kinds in which spaces, dashes and brackets are only formatting.
NUMBER_KINDS = frozenset({"iban", "card", "ssn", "phone", "mac"})

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Maps each kind to (prefilter, pattern); the pattern runs only if the prefilter matches. Among
# matches with the same start offset, the longest takes precedence, then the kind listed first.
_PATTERNS = {
    "email": (
        "@",
        r"(?<![\w.+%-])[.+%-]*+([\w.+%-]++@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})(?!\w)",
    ),
    "secret": (
        "[=:]|AKIA|gh[pos]_|sk-|Bearer |KEY-",
        r"""(?i:token|secret|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
        r"((?=[^\s0-9]{0,40}[0-9])[\w+/-]{8,}+(?:\.[\w-]{8,}+)*+)"
        r"""|(?i:passw(?:or)?d)["']? ?[=:] ?["']?"""
        r"""((?=[^\s0-9]{0,40}[0-9])[^\s"',;&<>()]{6,}(?<!\.))"""
        r"|\b(?:AKIA|gh[pos]_|sk-)([A-Za-z0-9]{16,}+)"
        r"|\bBearer ((?=[^\s0-9]{0,80}[0-9])[\w+/~-]{12,}+(?:\.[\w+/~-]++)*+)"
        r"|PRIVATE KEY-----\s++((?:[A-Za-z0-9+/=]{16,}+\s*+)++(?:[A-Za-z0-9+/=]++(?=\s*+-))?)",
    ),
    "iban": (
        "[0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    ),
    "card": (
        "[0-9]",
        r"(?<![\w+])(?<![0-9][.,])([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    ),
    "ssn": ("[0-9]", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    "ipv4": (
        "[0-9]",
        rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
    ),
    "ipv6": (":", r"(?<![\w:])((?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?![\w:])"),
    "mac": (
        "[0-9]",
        r"(?<![\w:-])([0-9a-fA-F]{2}(?:[:-][0-9a-fA-F]{2}){5})(?![:-]?\w)",
    ),
    "birth_date": (
        "[0-9]",
        r"\b([12][0-9]{3}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./][0-9]{1,2}[./]"
        r"|[0-9]{1,2} [A-Z][a-z]{2,8} |[A-Z][a-z]{2,8} [0-9]{1,2}, )[12][0-9]{3})\b",
    ),
    "phone": (
        "[0-9]",
        r"(?<![\w+])(?:\+1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b"
        r"|(?<![\w+])\+(?:[17]|[0-9]{2}(?:[0-9]\b)?)[ .-]?"
        r"((?:\([0-9]{1,4}\) ?)?[0-9]{1,12}(?:[ .-][0-9]{2,8}){0,4})\b",
    ),
    "street": (
        "[0-9] [A-Z]",
        r"(?<![\w.,/-])([1-9][0-9]{0,4}(?: [A-Z][a-z]++){1,3})"
        rf" (?:{'|'.join(STREET_TYPES)})\b",
    ),
}
_PREFILTERS = {prefilter: re.compile(prefilter) for prefilter, _ in _PATTERNS.values()}
_DETECTORS = {
    kind: (prefilter, re.compile(pattern))
    for kind, (prefilter, pattern) in _PATTERNS.items()
}


class Mention(NamedTuple):
    """An entity's span in a text. All mentions of an entity share the same canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    values = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in values) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def parse_date(text: str) -> tuple[date, str] | None:
    """Return the parsed date and its format, or ``None`` if no supported format matches."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(text, date_format).date(), date_format
    return None


def find_mentions(
    text: str, recognizer: Recognizer = lambda first, second: None
) -> list[Mention]:
    """Return the non-overlapping PII mentions in the full text, ordered by position.

    ``recognizer`` is called for pairs of capitalised words that are ambiguous in context.
    """
    mentions = []
    end = 0
    names = map(Mention._make, find_names(text, recognizer))
    for mention in sorted(
        [*_find_identifiers(text), *names], key=lambda m: (m.start, -m.end)
    ):
        if mention.start >= end:
            mentions.append(mention)
            end = mention.end
    return mentions


def _find_identifiers(text: str) -> Iterator[Mention]:
    prefilter_hits = {
        prefilter for prefilter, pattern in _PREFILTERS.items() if pattern.search(text)
    }
    for kind, (prefilter, pattern) in _DETECTORS.items():
        for match in pattern.finditer(text) if prefilter in prefilter_hits else ():
            if kind == "birth_date" and not is_preceded_by_cue(match, _BIRTH_CUES):
                continue
            if value := _canonicalize(kind, match[match.lastindex]):
                yield Mention(*match.span(match.lastindex), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical value of a match, or ``None`` if it fails validation for its kind.

    16-digit card numbers skip the Luhn check, since a mistyped number still leaks information.
    """
    value = re.sub(r"\W", "", raw_value) if kind in NUMBER_KINDS else raw_value
    match kind:
        case "secret":
            return value
        case "birth_date":
            return parsed[0].isoformat() if (parsed := parse_date(value)) else None
        case "card" if len(value) != 16 and luhn_remainder(value):
            return None
        case "iban" if iban_remainder(value) != 1:
            return None
        case "phone" if not 7 <= len(value) <= 14:
            return None
        case "ipv6" if not _is_ipv6(value):
            return None
    return value.lower()


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(text) >= 7 and any(map(str.isdigit, text))
