"""Reference implementation of the English Snowball stemmer, following the steps of the published algorithm."""

from __future__ import annotations

VOWELS = "aeiouy"

_EXCEPTIONS = "skis:ski skies:sky dying:die lying:lie tying:tie idly:idl gently:gentl ugly:ugli early:earli only:onli"
_INVARIANT = "singly:singl sky:sky news:news howe:howe atlas:atlas cosmos:cosmos bias:bias andes:andes"
_STEP_2 = """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate ator:ate
    alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive biliti:ble bli:ble ogi:og
    fulli:ful lessli:less li:"""
_STEP_3 = "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
_STEP_4 = "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ism: ate: iti: ous: ive: ize: ion:"


def _table(text: str) -> dict[str, str]:
    return dict(pair.split(":") for pair in text.split())


SUFFIXES = [
    *_table(f"{_STEP_2} {_STEP_3} {_STEP_4}"),
    *"sses ied ies us ss s eed eedly ed edly ing ingly y e l".split(),
]


def stem(word: str) -> str:
    exceptions = _table(f"{_EXCEPTIONS} {_INVARIANT}")
    if len(word) <= 2 or word in exceptions:
        return exceptions.get(word, word)
    letters = list(word)
    for index, letter in enumerate(letters):
        if letter == "y" and (index == 0 or letters[index - 1] in VOWELS):
            letters[index] = "Y"
    word = "".join(letters)
    r1 = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        _find_region_start(word, 0),
    )
    r2 = _find_region_start(word, r1)

    word = _step_1a(word)
    if word in (
        "inning",
        "outing",
        "canning",
        "herring",
        "earring",
        "proceed",
        "exceed",
        "succeed",
    ):
        return word
    word = _step_1b(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"
    for rules, region_start in ((_STEP_2, r1), (_STEP_3, r1), (_STEP_4, r2)):
        base, suffix = _split(word, *_table(rules))
        valid_endings = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}.get(suffix)
        if (
            suffix
            and len(base) >= (r2 if suffix == "ative" else region_start)
            and (not valid_endings or base[-1] in valid_endings)
        ):
            word = base + _table(rules)[suffix]
    base = word[:-1]
    should_drop_e = word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    )
    return (
        base if should_drop_e or (word.endswith("ll") and len(base) >= r2) else word
    ).replace("Y", "y")


def _step_1a(word: str) -> str:
    base, suffix = _split(word, "sses", "ied", "ies", "us", "ss", "s")
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return (
        base
        if suffix == "s" and any(letter in VOWELS for letter in base[:-1])
        else word
    )


def _step_1b(word: str, r1: int) -> str:
    base, suffix = _split(word, "eed", "eedly", "ed", "edly", "ing", "ingly")
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1 else word
    if not suffix or not any(letter in VOWELS for letter in base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(tuple(letter * 2 for letter in "bdfgmnprt")):
        return base[:-1]
    return base + "e" if len(base) <= r1 and _ends_with_short_syllable(base) else base


def _split(word: str, *suffixes: str) -> tuple[str, str]:
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def _find_region_start(word: str, start: int) -> int:
    candidate_starts = (
        index + 1
        for index in range(start + 1, len(word))
        if word[index - 1] in VOWELS and word[index] not in VOWELS
    )
    return next(candidate_starts, len(word))


def _ends_with_short_syllable(word: str) -> bool:
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and word[-1] not in "wxY")
