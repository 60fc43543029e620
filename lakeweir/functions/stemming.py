"""The English Snowball stemmer (Porter, "Snowball: A language for stemming algorithms", 2001) in Spark functions.

The suffix tables come from the published algorithm. R1 is the part of a word after its first vowel
followed by a non-vowel, and R2 is the same part of R1. A ``Y`` marks a y that acts as a consonant.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName, map_lookup

_V, _C = "[aeiouy]", "[^aeiouy]"
_BEFORE_R1 = f"(?>gener|commun|arsen|.*?{_V}{_C})"
_BEFORE_R2 = f"{_BEFORE_R1}(?>.*?{_V}{_C})"
_SHORT_SYLLABLE = f"{_C}{_V}[^aeiouywxY]|^{_V}{_C}"

_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
# Only a plural "s" is stripped from these words.
_INVARIANT_WORDS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
_IRREGULAR = _EXCEPTIONS | {
    word + plural: word for word in _INVARIANT_WORDS for plural in ("", "s")
}
# Rules for plurals, -ed and -ing. "#" is a placeholder for a removed suffix until the stem has been adjusted.
_INFLECTIONS = (
    (f"(^|{_V})y", "$1Y"),
    (
        f"(?<=ss)es$|(?<=..i)e[ds]$|(?<=^.?ie)[ds]$|^({_C}*+{_V}.*[^us])(?<!ie|sse)s$",
        "$1",
    ),
    (f"^({_BEFORE_R1}.*ee)d(?:ly)?$", "$1"),
    (f"^(?!.*eed(?:ly)?$)({_C}*+{_V}.*)(?:ed|ing)(?:ly)?$", "$1#"),
    (f"(at|bl|iz|^{_BEFORE_R1}(?<={_SHORT_SYLLABLE}))#$", "$1e"),
    (r"(?:([bdfgmnprt])\1)?#$", "$1"),
    (f"(?<=.{_C})[yY]$", "i"),
)
_DOUBLE_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_SINGLE_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_LAST_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Patterns the stem must match for these suffixes to be replaced or removed.
_STEM_CONDITIONS = {
    "ogi": "l$",
    "li": "[cdeghkmnrt]$",
    "ative": f"^{_BEFORE_R2}",
    "ion": "[st]$",
}
_FINAL_LETTER = f"^({_BEFORE_R2}.*(?=e$)|{_BEFORE_R1}.*(?<!{_SHORT_SYLLABLE})(?=e$)|{_BEFORE_R2}.*(?<=l)(?=l$)).$"


def stem(word: ColumnOrName) -> Column:
    """Return the stem of a lower-case word without apostrophes, such as ``ship`` for ``shipping``."""

    def apply_rules(text: Column) -> Column:
        for pattern, replacement in _INFLECTIONS:
            text = F.regexp_replace(text, pattern, replacement)
        text = _replace_suffix(text, _DOUBLE_SUFFIXES, _BEFORE_R1)
        text = _replace_suffix(text, _SINGLE_SUFFIXES, _BEFORE_R1)
        text = _replace_suffix(text, _LAST_SUFFIXES, _BEFORE_R2)
        return F.translate(F.regexp_replace(text, _FINAL_LETTER, "$1"), "Y", "y")

    return _bind(
        word,
        lambda w: F.when(F.length(w) <= 2, w).otherwise(
            F.coalesce(map_lookup(_IRREGULAR, w), apply_rules(w))
        ),
    )


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], region_prefix: str
) -> Column:
    """Replace the longest matching suffix if it lies after ``region_prefix``; shorter suffixes aren't tried."""

    def apply_replacement(text: Column) -> Column:
        suffix_pattern = f"(?:{'|'.join(replacements)})$"
        suffix = F.regexp_extract(text, suffix_pattern, 0)
        base = F.regexp_replace(text, suffix_pattern, "")
        stem_pattern = F.coalesce(map_lookup(_STEM_CONDITIONS, suffix), F.lit(""))
        can_replace = F.regexp_like(base, F.lit(f"^{region_prefix}")) & F.regexp_like(
            base, stem_pattern
        )
        return F.coalesce(
            F.when(can_replace, F.concat(base, map_lookup(replacements, suffix))), text
        )

    return _bind(word, apply_replacement)


def _bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once so the expression tree doesn't grow exponentially."""
    return F.get(F.transform(F.array(value), func), 0)
