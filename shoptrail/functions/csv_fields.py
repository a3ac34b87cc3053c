"""Strict parsing of single-line RFC 4180 records. All functions take column names.

Spark's CSV reader applies a declared schema by position and silently repairs malformed quoting.
These expressions let a job map fields by name and detect malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent missing values in the exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _has_quotes(line: str) -> Column:
    return F.col(line).contains('"')


def breaks_quoting(line: str) -> Column:
    """Check whether the line has an unclosed or misplaced quote."""
    return _has_quotes(line) & ~F.col(line).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: str) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quoted_split_sql = f"regexp_extract_all(`{line}` || ',', '({_FIELD_PATTERN}),', 1)"
    return F.expr(
        f"""if(contains(`{line}`, '"'), {quoted_split_sql}, split(`{line}`, ','))"""
    )


def has_more_fields(line: str, width: str) -> Column:
    """Check whether a correctly quoted line has more than ``width`` fields.

    Lines with no quotes are checked without splitting.
    """
    unquoted_check = F.expr(f"substring_index(`{line}`, ',', `{width}`) != `{line}`")
    return F.when(
        _has_quotes(line), F.size(split_fields(line)) > F.col(width)
    ).otherwise(unquoted_check)


def field_text(field: str) -> Column:
    """Return the unquoted field text, or null for a missing-value token."""
    missing_tokens_sql = ", ".join(
        f"""'{token}', '"{token}"'""" for token in MISSING_TOKENS
    )
    unquoted_sql = (
        f"""replace(substr(`{field}`, 2, length(`{field}`) - 2), '""', '"')"""
    )
    return F.expr(f"""CASE WHEN `{field}` IN ({missing_tokens_sql}) THEN NULL
                 WHEN startswith(`{field}`, '"') THEN {unquoted_sql}
                 ELSE `{field}` END""")


def to_integer(text: str) -> Column:
    """Parse digits with an optional minus sign and '.0' suffix as a long; otherwise return null.

    Spark's cast also accepts padding and a plus sign, so the first and last characters are checked.
    """
    digits_sql = (
        f"if(endswith(`{text}`, '.0'), left(`{text}`, length(`{text}`) - 2), `{text}`)"
    )
    format_check_sql = f"`{text}` >= '-' AND `{text}` < ':' AND substr({digits_sql}, -1) BETWEEN '0' AND '9'"
    return F.expr(f"if({format_check_sql}, try_cast({digits_sql} AS long), NULL)")
