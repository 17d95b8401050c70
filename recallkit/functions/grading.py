"""Flag and grade a recall by its reason code."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from recallkit.functions.text import first_match

# Reason-code digit for each grade, most severe first: danger, caution, watch. Any other code is normal.
GRADE_DIGITS = {"위험": "1", "주의": "2", "관심": "3"}
NORMAL = "정상"
GRADES = (*GRADE_DIGITS, NORMAL)
DANGER = GRADES[0]


def hazard_flag(code: Column) -> Column:
    """Return 1 if the code is non-null (even if empty), else 0. The flag is independent of the grade."""
    return code.isNotNull().cast("int")


def grade_level(code: Column) -> Column:
    """Return the index of the code's grade in `GRADES`; lower levels are more severe."""
    digits = GRADE_DIGITS.values()
    return first_match(
        ((code.contains(digit), level) for level, digit in enumerate(digits)),
        len(digits),
    )


def grade_name(level: Column) -> Column:
    """Return the grade name for a `grade_level`."""
    return get(lit(list(GRADES)), level)


def risk_grade(code: Column) -> Column:
    """Return the most severe grade whose digit occurs in the code, e.g. danger for `21` and normal for `40`."""
    return grade_name(grade_level(code))


def is_danger(code: Column) -> Column:
    """Return whether the code maps to the danger grade, or null if the code is null."""
    return code.contains(GRADE_DIGITS[DANGER])


def rules_matched(code: Column) -> Column:
    """Count the distinct grading digits in the code."""
    return sum(
        when(code.contains(digit), 1).otherwise(0) for digit in GRADE_DIGITS.values()
    )
