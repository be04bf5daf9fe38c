"""Typing of text cells as they land from CSV files and provider feeds.

All parsers are built-in Column expressions: a regular-expression guard
decides whether a cell is in an accepted form, and only then is it cast, so
anything else becomes NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, which unlike $ doesn't match before a last line break.

# Date formats a results file may use. Each accepted form is a guard pattern
# plus the Spark datetime pattern that reads it; two-digit years are 20yy.
DATE_FORMATS = {
    "dd/MM/yyyy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
    "dd/MM/yy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z", "dd/MM/yy"),
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
}

# The loader's default: day, month and a four-digit year only.
STRICT_DATE_FORMATS = ("dd/MM/yyyy",)
ALL_DATE_FORMATS = ("dd/MM/yyyy", "dd/MM/yy", "yyyy-MM-dd")

_INTEGER_TEXT = r"^-?[0-9]+(\.0)?\z"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_KICKOFF_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_date(text: Column, fmt: str) -> Column:
    """Rearrange a guarded date text to ``yyyy-MM-dd``; an impossible date
    (31 February) then fails the cast and gives NULL."""
    if fmt == "dd/MM/yyyy":
        return F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                        F.substring(text, 1, 2))
    if fmt == "dd/MM/yy":
        return F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 4, 2),
                        F.lit("-"), F.substring(text, 1, 2))
    return text


def parse_date(text, formats=STRICT_DATE_FORMATS) -> Column:
    """Date from text in the first accepted format it matches, else NULL.

    A pattern guard picks the format; the fields are then rearranged to ISO
    order and cast, which is much cheaper than a formatter parse.
    """
    text = _col(text)
    unknown = [f for f in formats if f not in DATE_FORMATS]
    if unknown:
        raise ValueError(f"unsupported date formats: {unknown}")
    parsed = [F.when(text.rlike(DATE_FORMATS[f][0]), _iso_date(text, f).try_cast("date"))
              for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_int(text) -> Column:
    """Integer written plainly or with a trailing ``.0``; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER_TEXT), F.substring_index(text, ".", 1).try_cast("int"))


def parse_double(text) -> Column:
    """Decimal text such as ``2.35`` as a double; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def kickoff_date(text) -> Column:
    """Date part of a ``yyyy-MM-dd HH:mm:ss`` kick-off text, else NULL."""
    text = _col(text)
    return F.when(
        text.rlike(_KICKOFF_TEXT),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"),
    )


def kickoff_is_readable(text) -> Column:
    return _col(text).rlike(_KICKOFF_TEXT) & kickoff_date(text).isNotNull()


# Printed Python dicts, e.g. {'id': '71', 'title': 'Alpha FC'} or
# {'h': '2', 'a': 0}: single- or double-quoted strings, numbers quoted or
# bare, and the bare token None. The JSON reader accepts single quotes, so a
# cell is parsed once into a struct of text fields (a number's text is kept
# as written). Before that, a bare None, True or False after a key becomes a JSON
# null, and a backslash that escapes neither a quote nor itself is doubled, so
# that a printed escape such as \xa0 stays as written. Neither costs the cell its
# other keys; a cell the reader cannot read gives NULL.
_BARE_WORD = r"""([{,]\s*['"]\w+['"]\s*:\s*)(?:None|True|False)(?=\s*[,}])"""
_PLAIN_BACKSLASH = r"""(?<!\\)((?:\\\\)*)\\(?!['"\\])"""


def dict_cell(cell, fields: tuple[str, ...]) -> Column:
    schema = ", ".join(f"`{f}` string" for f in fields)
    as_json = F.regexp_replace(F.regexp_replace(_col(cell), _BARE_WORD, "$1null"), _PLAIN_BACKSLASH, r"$1\\\\")
    return F.from_json(as_json, schema, {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                                         "mode": "PERMISSIVE"})


def dict_text(cell, key: str) -> Column:
    """Text of ``key`` in a printed dict cell, as written inside its quotes;
    NULL when the key is absent or the cell cannot be read."""
    return dict_cell(cell, (key,)).getField(key)


def dict_is_none(cell, key: str) -> Column:
    """True when ``key`` holds the bare token None (an unplayed placeholder)."""
    pattern = r"""[{,]\s*['"]""" + key + r"""['"]\s*:\s*None\s*[,}]"""
    return F.coalesce(_col(cell).rlike(pattern), F.lit(False))


def int_text(text) -> Column:
    """An integer written as digits; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def number_text(text) -> Column:
    """A decimal number such as ``1.534120``; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"),
                  text.try_cast("double"))


def dict_int(cell, key: str) -> Column:
    """Integer value of ``key`` (quoted or bare); None and junk give NULL."""
    return int_text(dict_text(cell, key))


def dict_double(cell, key: str) -> Column:
    """Numeric value of ``key`` (quoted or bare); None and junk give NULL."""
    return number_text(dict_text(cell, key))
