"""Keyed surrogates for PII that preserve its type, format, script and gender."""

import hmac
import random
import re
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property

from lagbook.llm.entities import NUMBER_KINDS, parse_date
from lagbook.llm.formats import ValueFormat
from lagbook.llm.names import FEMININE_FAMILY_NAME, GIVEN_NAMES

# Low-cardinality kinds are permuted, because a large corpus already contains every possible value.
PERMUTED_KINDS = frozenset({"given_name", "birth_date"})


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates that reveal nothing about the originals without the secret ``key``."""

    key: bytes = field(repr=False)

    def identity(self, kind: str, value: str) -> bytes:
        """Return a keyed digest for comparing and storing a value without exposing it."""
        return hmac.digest(self.key, f"{kind}:{value}".encode(), "sha256")[:16]

    def draw(self, kind: str, template: str, entity: bytes, attempt: int = 0) -> str:
        """Generate a value in the format of ``template``, the original or a previous surrogate."""
        if kind == "given_name":
            return self._next_names[template]
        if kind == "birth_date":
            return self._next_day(date.fromisoformat(template)).isoformat()
        rng = random.Random(
            hmac.digest(self.key, entity + attempt.to_bytes(4), "sha256")
        )
        return ValueFormat.of(kind, template).draw(rng)

    def _next_day(self, day: date) -> date:
        """Map a date through a keyed cyclic permutation of its year, so ages stay plausible.

        Days 1-12 could be read as months and are permuted separately, so no date format becomes
        ambiguous.
        """
        dates = (date(day.year, 1, 1) + timedelta(offset) for offset in range(366))
        cycle = [
            d for d in dates if d.year == day.year and (d.day > 12) == (day.day > 12)
        ]
        random.Random(self.identity("cycle", cycle[0].isoformat())).shuffle(cycle)
        return cycle[cycle.index(day) - 1]

    @cached_property
    def _next_names(self) -> dict[str, str]:
        """Map each listed name to its successor in a keyed cycle of the same script and gender."""
        successors = {}
        for names in GIVEN_NAMES.values():
            cycle = sorted(names, key=lambda name: self.identity("cycle", name))
            successors.update(zip(cycle, cycle[1:] + cycle[:1]))
        return successors


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the original mention's separators, case and gender."""
    if kind == "secret":
        return surrogate
    if kind == "street":
        return surrogate.title()
    if kind == "birth_date":
        original_date, date_format = parse_date(original)
        formatted = date.fromisoformat(surrogate).strftime(date_format)
        is_padded = (
            "%m" in date_format and original_date.strftime(date_format) == original
        )
        return formatted if is_padded else re.sub(r"\b0", "", formatted)
    if kind in NUMBER_KINDS:
        characters = iter(surrogate if original.islower() else surrogate.upper())
        return re.sub(r"\w", lambda _: next(characters), original) + "".join(characters)
    if kind.endswith("name"):
        suffix = (
            FEMININE_FAMILY_NAME.search(original.lower())
            if kind == "family_name"
            else None
        )
        name = surrogate + (suffix[0] if suffix else "")
        return name.upper() if original.isupper() else name.capitalize()
    aligned = original.rjust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(aligned, surrogate)
    )
