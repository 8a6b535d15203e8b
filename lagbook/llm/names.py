"""Distinguish person names from other capitalised words using context cues."""

import re
from collections.abc import Callable, Iterator
from functools import cached_property

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "alice amanda anna barbara camille carmen claire elena elizabeth emily emma fatima hannah"
        " isabel jane jennifer jessica julia karen laura linda lisa lucía maria marie mary monika"
        " nancy olivia patricia priya sabine sarah sofia sophie susan ursula"
    ).split(),
    ("LATIN", "male"): (
        "ahmed andrew antonio carlos charles daniel david françois george hans jacques james javier"
        " john josé joseph juan jürgen kevin klaus luis matthew michael miguel mohammed paul peter"
        " pierre rahul richard robert stefan steven thomas william wolfgang"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай сергей".split(),
    ("GREEK", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    ("GREEK", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
NAME_GROUPS = {name: group for group, names in GIVEN_NAMES.items() for name in names}
# Honorifics, mapped to the kind of given name that follows each.
_TITLES = {
    **dict.fromkeys(
        "mrs ms miss frau madame mme señora sra госпожа".split(), "female_name"
    ),
    **dict.fromkeys("mr herr monsieur señor sr господин".split(), "male_name"),
    **dict.fromkeys("dr prof".split(), "neutral_name"),
}
# Russian family names with these suffixes add a vowel in the feminine form.
FEMININE_FAMILY_NAME = re.compile(r"(?<=ов|ев|ёв|ин)а$")
# English street suffixes and their abbreviations.
STREET_TYPES = "Street Avenue Road Lane Boulevard Terrace St Ave Rd Blvd".split()

# Introductions are nearly always followed by a name; the weaker preceding cues often are.
_INTRODUCTIONS = tuple(
    "my name is,her name is,his name is,ich heiße,mein name ist,m'appelle,me llamo,меня зовут,"
    "sincerely,regards,yours truly,cordialement,atentamente,freundlichen grüßen".split(
        ","
    )
)
_PRECEDING_CUES = tuple(
    "according to,ask,attn,author,call,cc,contact,dear,email,hello,hi,i am,i'm,meet,met,patient,"
    "posted by,sent by,signed,signed by,thank you,thanks,told,written by".split(",")
)
# Words that often follow a name.
_FOLLOWING_CUES = frozenset(
    "added asked called died explained married replied said says told who wrote".split()
)
# Words that are capitalised because they start a sentence, not a name.
_SENTENCE_STARTERS = frozenset(
    "a after an and as at but by for from if in my on our the then this to when with your".split()
)
# Words that indicate a location, an organisation or another non-person entity.
_NON_PERSON_WORDS = frozenset(
    "academy airport association bank cathedral center centre church city college committee company"
    " corporation council county department foundation gmbh group hospital hotel inc institute"
    " island license ltd ministry museum news office press saint san santa school service services"
    " support team times university".split()
) | set(map(str.lower, STREET_TYPES))

_CUE_WINDOW_CHARS = 32
_MIN_EVIDENCE_SCORE = 2
_NEXT_WORD = re.compile(r",? (\w+)")
_LIST_SEPARATOR = re.compile(r",? (?:(?:and|or|und|oder|et|ou|y|o|и|&) )?")


def _build_char_class(predicate: Callable[[str], bool]) -> str:
    return f"[{''.join(filter(predicate, map(chr, range(1 << 16))))}]"


_CAPITAL = _build_char_class(str.isupper)
_SMALL = _build_char_class(str.islower)
_NAME = (
    rf"{_CAPITAL}(?<!\w.)(?:['c]{_CAPITAL})?{_SMALL}++(?:-{_CAPITAL}{_SMALL}++)?(?!\w)"
)
_CAPITALIZED = re.compile(rf"{_NAME}|{_CAPITAL}(?<!\w.)(?:['-]?{_CAPITAL})++(?!\w)")
_CAPITALIZED_RUN = re.compile(
    rf"({_NAME})(?=(\.?) ({_CAPITAL}\. )?({_NAME})(?: ({_NAME}))?)"
)
# Separator between two parts of a name: a space and an optional middle initial.
NAME_PART_SEPARATOR = re.compile(r" (?:\w\. )?")

# Takes two capitalised words and returns the kind of the first if they are a known person name.
Recognizer = Callable[[str, str], str | None]


def is_preceded_by_cue(match: re.Match, cues: tuple[str, ...]) -> bool:
    """Return whether one of ``cues`` directly precedes the match, ignoring separators."""
    prefix = match.string[max(0, match.start() - _CUE_WINDOW_CHARS) : match.start()]
    prefix = prefix.lower().rstrip(":, \r\n")
    if not prefix.endswith(cues):
        return False
    return any(
        prefix.endswith(cue) and not prefix[: -len(cue)][-1:].isalpha() for cue in cues
    )


def find_names(
    text: str, recognizer: Recognizer
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, value) for each part of a person's name.

    Once a part is detected, all its occurrences match, including standalone and uppercase ones.
    """
    kinds = _NameScanner(text).kinds(recognizer)
    case_variants = {
        variant: name for name in kinds for variant in (name.upper(), name)
    }
    for match in _CAPITALIZED.finditer(text) if kinds else ():
        if name := case_variants.get(match[0]):
            kind, value = kinds[name], name.lower()
            if value in NAME_GROUPS:
                kind = "given_name"
            elif kind == "family_name":
                value = FEMININE_FAMILY_NAME.sub("", value)
            yield *match.span(), kind, value


class _NameScanner:
    """Single-pass scanner over the runs of capitalised words in a text."""

    def __init__(self, text: str):
        self._text, self._last_person_end = text, None

    def kinds(self, recognizer: Recognizer) -> dict[str, str]:
        """Map each name part to its kind, using ``recognizer`` to resolve ambiguous pairs."""
        kinds, ambiguous_pairs = {}, {}
        for match in _CAPITALIZED_RUN.finditer(self._text):
            first, period, _, second, third = match.groups("")
            if second.lower() in _TITLES:
                continue
            if first.lower() in _TITLES:
                kinds.setdefault(
                    second, _TITLES[first.lower()] if third else "family_name"
                )
            elif period or _is_non_person(match):
                continue
            elif self._evidence(match) >= _MIN_EVIDENCE_SCORE:
                kinds.setdefault(first, "neutral_name")
                kinds.setdefault(second, "family_name")
            else:
                ambiguous_pairs[first, second] = None
                continue
            if third not in STREET_TYPES:
                kinds.setdefault(third, "family_name")
            self._last_person_end = match.end(match.lastindex)
        for first, second in ambiguous_pairs:
            if not (first in kinds and second in kinds) and (
                kind := recognizer(first, second)
            ):
                kinds.setdefault(first, kind)
                kinds.setdefault(second, "family_name")
        return kinds

    def _evidence(self, match: re.Match) -> int:
        """Score a candidate name: two points per strong signal and one per weak signal."""
        first, _, initial, second, _ = map(str.lower, match.groups(""))
        next_word = _NEXT_WORD.match(self._text, match.end(match.lastindex))
        prev_end = self._last_person_end
        strong_signals = first in NAME_GROUPS, is_preceded_by_cue(match, _INTRODUCTIONS)
        weak_signals = (
            initial,
            is_preceded_by_cue(match, _PRECEDING_CUES),
            next_word and next_word[1] in _FOLLOWING_CUES,
            prev_end and _LIST_SEPARATOR.fullmatch(self._text, prev_end, match.start()),
        )
        score = 2 * sum(strong_signals) + sum(map(bool, weak_signals))
        return score and score + self._words.isdisjoint((first, second))

    @cached_property
    def _words(self) -> set[str]:
        """Distinct words in the text. One that also occurs in lowercase is less likely a name."""
        return set(self._text.split())


def _is_non_person(match: re.Match) -> bool:
    words = [word.lower() for word in match.groups("")]
    preceding = match.string[
        max(0, match.start() - _CUE_WINDOW_CHARS) : match.start()
    ].split(" ")[-2:-1]
    words += (word.lower() for word in preceding if word.istitle())
    return (
        words[0] in _SENTENCE_STARTERS
        or words[0] in _PRECEDING_CUES
        or not _NON_PERSON_WORDS.isdisjoint(words)
    )
