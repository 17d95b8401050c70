"""Classify failed tests by hazard and generate recall reason sentences."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from recallkit.functions.text import (
    default_if_empty,
    first_match,
    is_empty,
    keyword_category,
    text_before,
)

# Keywords for each hazard category, in order of precedence.
HAZARD_KEYWORDS = {
    "microbe": ("대장균", "황색포도상구균", "세균", "리스테리아"),
    "heavy_metal": ("중금속", "납", "카드뮴"),
    "preservative": ("보존료", "합성"),
    "foreign_matter": ("이물",),
}
OTHER = "other"
UNKNOWN = "unknown"
HAZARD_CATEGORIES = (*HAZARD_KEYWORDS, OTHER, UNKNOWN)

# Recall sentence template for each hazard category; {} is the placeholder for the test item.
SENTENCE_TEMPLATES = {
    "microbe": "미생물 오염({}) 기준치 초과로 인한 회수",
    "heavy_metal": "중금속({}) 기준치 초과로 인한 회수",
    "preservative": "합성보존료 기준치 초과로 인한 회수",
    "foreign_matter": "이물질 혼입으로 인한 회수",
    OTHER: "{} 기준 부적합으로 인한 회수",
}
# The Korean word for "detected", and the template for a preservative test whose result names a detected substance.
DETECTED = "검출"
DETECTED_SENTENCE = "합성보존료({}) 검출로 인한 회수"
# Used when the test item or result is missing and there is no recall action.
FALLBACK_SENTENCE = "검사결과 부적합"


def hazard_category(item: Column) -> Column:
    """Map a test item to one of `HAZARD_CATEGORIES`: `unknown` if null or empty, `other` if no keyword matches."""
    return when(is_empty(item), UNKNOWN).otherwise(
        keyword_category(item, HAZARD_KEYWORDS, OTHER)
    )


def recall_sentence(item: Column, result: Column, action: Column) -> Column:
    """Build the recall reason sentence, falling back to the recall action if the test item or result is missing.

    The substance is the text before the word for "detected", even when that text is the negation prefix.
    """
    category = keyword_category(item, HAZARD_KEYWORDS, OTHER)
    is_preservative_detected = (category == "preservative") & result.contains(DETECTED)
    return first_match(
        [
            (
                is_empty(item) | is_empty(result),
                default_if_empty(action, FALLBACK_SENTENCE),
            ),
            (
                is_preservative_detected,
                fill_template(DETECTED_SENTENCE, text_before(result, DETECTED)),
            ),
            *(
                (category == hazard, fill_template(SENTENCE_TEMPLATES[hazard], item))
                for hazard in HAZARD_KEYWORDS
            ),
        ],
        default=fill_template(SENTENCE_TEMPLATES[OTHER], item),
    )


def fill_template(template: str, value: Column) -> Column:
    """Substitute `value` for the template's `{}` placeholder, if it has one."""
    prefix, placeholder, suffix = template.partition("{}")
    return concat(lit(prefix), value, lit(suffix)) if placeholder else lit(template)
