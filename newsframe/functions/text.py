"""Column expressions for cleaning and tokenising text, all evaluated inside the JVM.

Whitespace means ``Character.isWhitespace``: Unicode space separators except the
no-break spaces U+00A0, U+2007 and U+202F, plus tab, line feed, vertical tab, form feed,
carriage return, U+001C to U+001F, U+2028 and U+2029. Java's ``\\p{javaWhitespace}``
is exactly that class; note that ``\\s`` would miss the ideographic space U+3000.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITESPACE = r"\p{javaWhitespace}"
# The same whitespace as an RE2 character class, for reference SQL in other engines.
SQL_WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)
# A letter or a decimal digit; tokens without one are punctuation and are not kept.
WORD_CHAR = r"[\p{L}\p{Nd}]"
# Spaced-text word: a maximal run of letters (with their combining marks) and digits.
WORD_RUN = r"(?:\p{L}\p{M}*|\p{Nd})+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Delete every whitespace character; null stays null."""
    return F.regexp_replace(_col(c), WHITESPACE + "+", "")


def trim_whitespace(c) -> Column:
    """Remove whitespace from both ends only."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def is_blank(c) -> Column:
    """True for empty or whitespace-only text, false otherwise, null for null."""
    return F.length(strip_whitespace(c)) == 0


def word_tokens(c) -> Column:
    """Lower-cased runs of letters and digits, in order with repeats; null text gives []."""
    toks = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_RUN), 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def register_clean_text(spark: SparkSession, name: str = "clean_text") -> None:
    """Make whitespace deletion callable from SQL as ``name(s)``.

    It is a SQL function whose body is a built-in expression, so queries that call it
    keep whole-stage code generation; no Python runs per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN regexp_replace(s, '\\\\p{{javaWhitespace}}+', '')"
    )
