"""Column expressions shared by the extractors. All are built-in Spark functions (JVM side)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters: anything that is not Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS,
# which includes tab, CR and no-break space) and not the separators U+001C..U+001F.
TOKEN_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"

# One white-space character, by the same definition; needs the flag (?U).
SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

# Unicode white space at either end of a string.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# A pt-BR amount: optional '-', digits (optionally grouped by '.' in threes), ',' and decimals.
PTBR_DECIMAL_PATTERN = r"^-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?$"

# Strict money cell: optional '-', digits in groups of three separated by '.', ',' and two digits.
PTBR_MONEY_PATTERN = r"^-?\d{1,3}(\.\d{3})*,\d{2}$"


def regex_literal(text: str) -> str:
    """Java regex that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def strip_space(col: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def tokens(col: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; never an empty token."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def ptbr_decimal(col: Column, scale: int = 2) -> Column:
    """Read a pt-BR amount ('1.234,56', '-0,03') as decimal(18, scale); null when it does not parse."""
    cleaned = F.regexp_replace(F.regexp_replace(col, r"\.", ""), ",", ".")
    return F.when(col.rlike(PTBR_DECIMAL_PATTERN), cleaned.try_cast(f"decimal(18,{scale})"))


def comma_decimal(col: Column, scale: int = 2) -> Column:
    """Read an amount whose only mark is ',' for decimals ('1234,56'); null when it does not parse."""
    return F.when(col.rlike(r"^-?\d+(,\d+)?$"), F.regexp_replace(col, ",", ".").try_cast(f"decimal(18,{scale})"))


def whole_number(col: Column) -> Column:
    """An optionally signed run of digits as bigint, else null."""
    return F.when(col.rlike(r"^-?\d+$"), col.try_cast("bigint"))


def br_date(col: Column) -> Column:
    """A real calendar date written dd/MM/yyyy, else null."""
    return F.when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(col, "dd/MM/yyyy"))


def _latin_base_letters() -> tuple[str, str]:
    """Latin letters with diacritics and the ASCII base letter of each.

    Derived from Unicode canonical decomposition, but for letters with a stroke, which have none.
    """
    source, target = list("ØøŁłĐđĦħŦŧ"), list("OoLlDdHhTt")
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


LATIN_ACCENTED, LATIN_BASE = _latin_base_letters()


def sanitize_name(col: Column) -> Column:
    """Column-name cleaning: base letters, ' ' to '_', drop non-word characters, lower case.

    'Preço / Ajuste' -> 'preco__ajuste', 'C/V' -> 'cv', 'Data Pregão' -> 'data_pregao'.
    Idempotent.
    """
    ascii_letters = F.translate(col, LATIN_ACCENTED, LATIN_BASE)
    underscored = F.replace(ascii_letters, F.lit(" "), F.lit("_"))
    return F.lower(F.regexp_replace(underscored, r"[^A-Za-z0-9_]", ""))


def error_class(col: Column) -> Column:
    """The text of an error's first line before its first ':', trimmed (the whole line without one)."""
    first_line = F.substring_index(col, "\n", 1)
    return strip_space(F.substring_index(first_line, ":", 1))


def path_trade_date(doc_id: Column) -> Column:
    """The yyyy/mm/dd date in a path such as archive/2026/05/09/nota_1.pdf, else null."""
    found = F.regexp_extract(doc_id, r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/", 0)
    parts = F.regexp_extract(doc_id, r"(?:^|/)(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(found != "", F.try_to_date(parts, "yyyy/MM/dd"))


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (for ordering keys)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
