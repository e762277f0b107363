"""Column expressions for delimited text, integers and paths.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions; a separator is
# escaped character by character so it is matched literally.
_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")

# A strictly written 32-bit integer: optional sign, then ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A strictly written decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(sep: str) -> str:
    """A regex that matches ``sep`` literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in sep)


def strip_trailing_separators(value: Column | str, sep: str) -> Column:
    """The text without the run of ``sep`` at its end."""
    return F.regexp_replace(_col(value), f"(?:{literal_pattern(sep)})+\\z", "")


def split_stripped(value: Column | str, stripped: Column | str, sep: str) -> Column:
    """Java-style split of ``value`` given ``stripped``, its text without trailing separators."""
    v, s = _col(value), _col(stripped)
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(s == "", F.array().cast("array<string>"))
        .otherwise(F.split(s, literal_pattern(sep), -1))
    )


def split_fields(value: Column | str, sep: str) -> Column:
    """Split text at every ``sep`` the way Java's ``String.split`` does.

    Trailing empty fields are dropped, earlier empty fields are kept, an empty
    line gives one empty field and a line made only of separators gives none.
    """
    return split_stripped(value, strip_trailing_separators(value, sep), sep)


def field(fields: Column | str, pos: int) -> Column:
    """0-based field ``pos`` of a split array, NULL when the line is too short."""
    return F.get(_col(fields), F.lit(pos))


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an optional sign followed only by ASCII digits."""
    t = _col(text)
    return t.isNotNull() & t.rlike(INTEGER_TEXT)


def int_or_null(text: Column | str, kind: str = "int") -> Column:
    """The value of strictly written integer text of type ``kind``, otherwise NULL."""
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast(kind))


def integer_problem(text: Column | str) -> Column:
    """'not_integer', 'overflow' or NULL for a field that must be a 32-bit integer."""
    t = _col(text)
    return (
        F.when(~is_integer_text(t), F.lit("not_integer"))
        .when(t.try_cast("int").isNull(), F.lit("overflow"))
    )


def decimal_or_null(text: Column | str) -> Column:
    """A double from strictly written decimal text (sign, digits, optional fraction)."""
    t = _col(text)
    return F.when(t.isNotNull() & t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def utf8(binary: Column | str) -> Column:
    """Bytes read as UTF-8 text; bytes that aren't UTF-8 become replacement characters."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def parent_path(path: Column | str) -> Column:
    """Text up to the last '/', or '/' when that is empty (a top-level path)."""
    p = _col(path)
    up = F.regexp_extract(p, r"(?s)^(.*)/[^/]*\z", 1)
    return F.when(up == "", F.lit("/")).otherwise(up)


def last_component(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def path_prefixes(path: Column | str) -> Column:
    """Every prefix of ``path`` that ends just before a '/', shortest first.

    For '/a/b/c' this is ['', '/a', '/a/b']: exactly the strings ``q`` for which
    the path starts with ``q`` followed by '/'.
    """
    parts = F.split(_col(path), "/", -1)
    n = F.size(parts) - 1
    return F.when(
        n >= 1,
        F.transform(F.sequence(F.lit(1), n), lambda k: F.array_join(F.slice(parts, 1, k), "/")),
    ).otherwise(F.array().cast("array<string>"))


def double_from_bytes(binary: Column | str) -> Column:
    """An 8-byte big-endian IEEE 754 value as a double; NULL for any other length.

    The bytes are read as a signed 64-bit integer and reinterpreted with
    ``Double.longBitsToDouble`` on the JVM.
    """
    b = _col(binary)
    bits = F.conv(F.hex(b), 16, -10).cast("bigint")
    as_double = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits)
    return F.when(F.length(b) == 8, as_double.cast("double"))
