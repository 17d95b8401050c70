"""Compare text as the source database does: ignoring case, accents and trailing spaces.

The comparison is expressed as a plain string key, not as an ICU collation. A key is computed once
per row and then hashes and sorts as bytes, while a collated column forces sort-based aggregation
and calls ICU for every comparison.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import expr

from recallkit.functions.text import quoted

# Latin-1 through kana: covers all accented letters, all accents and the Hangul jamo, but no Hangul syllables.
_ALPHABET_CODE_POINTS = range(0xC0, 0x3100)
_COMBINING_ACCENTS = range(0x300, 0x370)


def _build_accent_rules() -> tuple[dict[str, str], str]:
    """Return a map of accented lowercase letters to their Unicode base letters, and the combining marks to strip."""
    base_letters = {}
    accents = set(map(chr, _COMBINING_ACCENTS))
    for letter in map(chr, _ALPHABET_CODE_POINTS):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and letter == letter.lower() and not unicodedata.combining(base):
            if all(map(unicodedata.combining, marks)):
                base_letters[letter] = base
                accents.update(marks)
    return base_letters | {"ς": "σ"}, "".join(sorted(accents))


_BARE_LETTERS, _ACCENTS = _build_accent_rules()

# Composes Hangul jamo sequences (initial, vowel, optional final) into syllables using the Unicode algorithm. Also
# composes a syllable with a following final consonant, unless it already has one.
_COMPOSE_HANGUL = """
    array_join(transform(
        regexp_extract_all({text}, '(?s)[ᄀ-ᄒ][ᅡ-ᅵ][ᆨ-ᇂ]?|[가-힣][ᆨ-ᇂ]|.', 0),
        jamo -> coalesce(decode(unhex(hex(CASE
            WHEN length(jamo) = 1 THEN NULL
            WHEN ascii(jamo) < ascii('가') THEN ascii('가')
                + (ascii(jamo) - ascii('ᄀ')) * 588
                + (ascii(substr(jamo, 2)) - ascii('ᅡ')) * 28
                + greatest(ascii(substr(jamo, 3)) - ascii('ᆧ'), 0)
            WHEN (ascii(jamo) - ascii('가')) % 28 = 0 THEN ascii(jamo) + ascii(substr(jamo, 2)) - ascii('ᆧ')
        END)), 'UTF-16BE'), jamo)), '')
"""


def collation_key(column: str) -> Column:
    """Return a key for a string column, such that two values share a key if and only if they collate as equal."""
    quoted_name = quoted(column)
    lowered = f"lower(rtrim({quoted_name}))"
    composed = f"if({quoted_name} RLIKE '[ᄀ-ᄒᆨ-ᇂ]', {_COMPOSE_HANGUL.format(text=lowered)}, {lowered})"
    unaccented = f"translate({composed}, '{''.join(_BARE_LETTERS)}{_ACCENTS}', '{''.join(_BARE_LETTERS.values())}')"
    alphabet_pattern = (
        f"[{chr(_ALPHABET_CODE_POINTS[0])}-{chr(_ALPHABET_CODE_POINTS[-1])}]"
    )
    skip_normalization = f"octet_length({quoted_name}) = length({quoted_name}) OR NOT {quoted_name} RLIKE '{alphabet_pattern}'"
    return expr(f"if({skip_normalization}, {lowered}, {unaccented})")


def literal_collation_key(text: str) -> str:
    """Return the `collation_key` of a string literal."""
    unaccented = (
        text.rstrip(" ")
        .lower()
        .translate(str.maketrans(_BARE_LETTERS | dict.fromkeys(_ACCENTS)))
    )
    return unicodedata.normalize("NFC", unaccented)
