"""Column expressions for loosely typed feed text.

Everything here returns a ``Column`` evaluated by Spark's own functions, so the
expressions stay inside whole-stage code generation and never leave the JVM.
Given a column name, an expression is built from SQL text in a single call to
the JVM instead of one call per function node, which keeps plan construction
cheap for wide cleaning projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dot-decimal number with an optional sign: "12", "-3", "12.5", ".5", "12.".
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# An ISO calendar date written exactly as yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A time of day written exactly as HH:MM.
HH_MM_TEXT = r"^[0-9]{2}:[0-9]{2}\z"

# The characters Python's str.strip() removes: Unicode white space plus the
# ASCII file, group, record and unit separators.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def sql_string(value: str) -> str:
    """A SQL string literal (raw, no escape processing needed for the patterns above)."""
    return "r'" + value.replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted SQL identifier; dotted names address struct fields."""
    return ".".join(f"`{part}`" for part in name.split("."))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020 only)."""
    return F.trim(col_of(c))


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, {sql_string(STRIP_PATTERN)}, '')"


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``."""
    if isinstance(c, str):
        return F.expr(strip_sql(ident(c)))
    return F.regexp_replace(c, STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text."""
    if isinstance(c, str):
        return F.expr(f"({ident(c)} IS NULL OR length(trim({ident(c)})) = 0)")
    return c.isNull() | (F.length(F.trim(c)) == 0)


def is_blank_unicode(c: Column | str) -> Column:
    """True for NULL, empty or all-white-space text (any Unicode white space)."""
    if isinstance(c, str):
        return F.expr(f"({ident(c)} IS NULL OR length({strip_sql(ident(c))}) = 0)")
    return c.isNull() | (F.length(strip_unicode(c)) == 0)


def decimal_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE {sql_string(DECIMAL_TEXT)} THEN try_cast(trim({c}) AS DOUBLE) END"


def parse_decimal(c: Column | str) -> Column:
    """Text without surrounding spaces as a double, NULL unless dot-decimal."""
    if isinstance(c, str):
        return F.expr(decimal_sql(ident(c)))
    s = F.trim(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_int_truncated(c: Column | str) -> Column:
    """Text as an int, truncated toward zero; NULL when not dot-decimal or out of range."""
    if isinstance(c, str):
        return F.expr(f"try_cast({decimal_sql(ident(c))} AS INT)")
    return parse_decimal(c).try_cast("int")


def parse_iso_date(c: Column | str) -> Column:
    """A date when the text is exactly yyyy-MM-dd and a real date, else NULL."""
    if isinstance(c, str):
        q = ident(c)
        return F.expr(f"CASE WHEN {q} RLIKE {sql_string(ISO_DATE_TEXT)} THEN try_to_date({q}, 'yyyy-MM-dd') END")
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def nonempty(c: Column | str) -> Column:
    """NULL for empty text, the value otherwise."""
    return F.nullif(col_of(c), F.lit(""))


def two_digit(n: Column | str) -> Column:
    """Zero-pad an integer to at least two digits; NULL stays NULL."""
    if isinstance(n, str):
        return F.expr(f"CASE WHEN {ident(n)} IS NOT NULL THEN format_string('%02d', {ident(n)}) END")
    return F.when(n.isNotNull(), F.format_string("%02d", n))


def map_value(m: Column | str, key: str) -> Column:
    """Look a key up in a map column, NULL when absent."""
    return F.try_element_at(col_of(m), F.lit(key))


def without_exponent(number: Column) -> Column:
    """The text of a double with its exponent written out: 1.5E7 becomes 15000000.0."""
    exponent = F.regexp_extract(number, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(number, r"E.*|[.-]", ""), "0+$", "")
    whole = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), F.lit("0"))
    fraction = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return F.when(exponent.isNull(), number).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))
