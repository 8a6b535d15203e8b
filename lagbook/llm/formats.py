"""Infer the format of a PII value, and count or sample the values that share that format."""

import math
import random
import re
import string
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple, Self

from lagbook.llm.entities import iban_remainder, luhn_remainder

# Consonants and vowels used to generate names, by Unicode script.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρστ", "αειου"),
}
# Suffix for each kind of name, by Unicode script.
_NAME_SUFFIXES = {
    "female_name": {"LATIN": "na", "CYRILLIC": "ния", "GREEK": "νία"},
    "male_name": {"LATIN": "rd", "CYRILLIC": "мир", "GREEK": "νος"},
    "neutral_name": {"LATIN": "l", "CYRILLIC": "ша", "GREEK": "λι"},
    "family_name": {"LATIN": "son", "CYRILLIC": "нов", "GREEK": "γλου"},
}
# IPv4 host octets by digit count, and SSN area, group and serial numbers.
_OCTETS = {
    n: [str(octet) for octet in range(1, 255) if len(str(octet)) == n]
    for n in (1, 2, 3)
}
_SSN_PARTS = [
    [f"{n + 1:0{len(limit)}d}" for n in range(int(limit))]
    for limit in ("665", "99", "9999")
]


class ValueFormat(NamedTuple):
    """A format for values of one ``kind``, built by concatenating one string from each slot.

    All strings within a slot have the same length.
    """

    kind: str
    slots: list[Sequence[str]]

    @classmethod
    def of(cls, kind: str, template: str) -> Self:
        return cls(kind, _get_format_slots(kind, template))

    @property
    def name(self) -> str:
        return f"{self.kind}:" + "".join(slot[0] + slot[-1] for slot in self.slots)

    @property
    def capacity(self) -> int:
        return math.prod(map(len, self.slots))

    def holds(self, value: str) -> bool:
        """Check whether this format can generate ``value``, before check digits are applied."""
        start = 0
        for slot in self.slots:
            if value[start : start + len(slot[0])] not in slot:
                return False
            start += len(slot[0])
        return start == len(value)

    def draw(self, rng: random.Random) -> str:
        value = "".join(map(rng.choice, self.slots))
        if self.kind == "card":
            return f"{value[:-1]}{-luhn_remainder(value) % 10}"
        if self.kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        return value


def widen_format(kind: str, template: str) -> str:
    """Extend ``template`` by one digit, letter or syllable to increase its format's capacity."""
    match kind:
        case "email":
            return template[0] + template
        case "ipv4":
            return re.sub(r"\b[0-9]{1,2}\b", r"1\g<0>", template, count=1)
        case "street":
            return "1" + template
    return template + template[-2:] if kind in _NAME_SUFFIXES else template + "0"


def _get_format_slots(kind: str, template: str) -> list[Sequence[str]]:
    match kind:
        case "email":
            address, _, tld = template.rpartition(".")
            return [*_get_alphabets(address), [f".{tld}"]]
        case "ipv4":
            return [
                slot
                for octet in template.split(".")
                for slot in (".", _OCTETS[len(octet)])
            ][1:]
        case "card":
            return [template[0], *_get_alphabets(template[1:-1]), "0"]
        case "iban":
            return [[template[:2] + "00"], *_get_alphabets(template[4:])]
        case "ssn":
            return _SSN_PARTS
        case "street":
            number, *names = template.split()
            name_slots = (
                slot
                for name in names
                for slot in (" ", *_get_format_slots("neutral_name", name))
            )
            return ["123456789", *_get_alphabets(number[1:]), *name_slots]
    if (
        kind in _NAME_SUFFIXES
        and (script := _get_unicode_script(template[0])) in _CONSONANTS_AND_VOWELS
    ):
        suffix = _NAME_SUFFIXES[kind][script]
        return [
            *_CONSONANTS_AND_VOWELS[script]
            * max(2, (len(template) - len(suffix)) // 2),
            [suffix],
        ]
    return _get_alphabets(template)


def _get_alphabets(value: str) -> list[str]:
    is_hex = bool(re.fullmatch(r"[0-9a-fA-F:-]+", value))
    return [_get_alphabet(character, is_hex) for character in value]


def _get_alphabet(character: str, is_hex: bool) -> str:
    """Return the allowed replacements for ``character``. Punctuation is preserved."""
    if not character.isalnum():
        return character
    if not character.isalpha():
        return string.digits
    script = _get_unicode_script(character)
    if is_hex:
        letters = "abcdef"
    elif script in _CONSONANTS_AND_VOWELS:
        letters = "".join(_CONSONANTS_AND_VOWELS[script])
    else:
        candidates = map(
            chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1)
        )
        letters = "".join(
            c
            for c in candidates
            if c.isalpha() and c == c.lower() and _get_unicode_script(c) == script
        )
    return (
        letters.upper() if character.isupper() else letters
    ) or string.ascii_lowercase


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "LATIN").split()[0]
