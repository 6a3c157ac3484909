"""Text cleaning expressions shared by every job.

All helpers return native Column expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions._util import as_col

# Characters treated as white space when trimming or splitting typed-in text:
# Java's \s plus the Unicode spaces Python's str.strip() also removes
# (NBSP, NEL, Ogham space, U+2000-U+200A, line/paragraph separators,
# narrow NBSP, medium math space, ideographic space U+3000, and the
# information separators U+001C-U+001F).
WS = (
    r"[\s\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An optional sign, digits, and optionally a dot followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A float literal as spreadsheets render numbers, exponent allowed.
FLOAT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters that are illegal in Windows file names.
ILLEGAL_NAME_CHARS = r'[\\/:*?"<>|]'


# The same characters, listed, for btrim (a character scan, not a regex).
WS_CHARS = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
            + "".join(chr(cp) for cp in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def trim_ws(c) -> Column:
    """Trim leading and trailing white space, tabs and U+3000 included."""
    return F.btrim(as_col(c), F.lit(WS_CHARS))


def blank_to_null(c) -> Column:
    """Trimmed text, with empty results turned into NULL."""
    t = trim_ws(c)
    return F.when(t != "", t)


def is_blank(c) -> Column:
    """True when the value is NULL or only white space."""
    return F.coalesce(trim_ws(c) == "", F.lit(True))


def plain_number(c) -> Column:
    """Trimmed plain decimal text as double; anything else gives NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def number_failed(c) -> Column:
    """True when the trimmed text is non-empty and not a plain decimal number.

    NULL and blank text do not fail; they simply give a NULL value.
    """
    t = trim_ws(c)
    return F.coalesce((t != "") & ~t.rlike(PLAIN_NUMBER), F.lit(False))


def float_number(c) -> Column:
    """Trimmed float text (exponent allowed) as double; otherwise NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(FLOAT_NUMBER), t.try_cast("double"))


def cut_at(c, delim: str) -> Column:
    """Text before the first occurrence of ``delim`` (the whole text if absent)."""
    return F.substring_index(as_col(c), delim, 1)


def first_token(c) -> Column:
    """Trimmed text cut at its first white space."""
    return F.regexp_replace(trim_ws(c), f"(?s){WS}.*$", "")


# Full-width forms U+FF02..U+FF5E and their ASCII counterparts U+0022..U+007E.
FULL_WIDTH = "".join(chr(cp) for cp in range(0xFF02, 0xFF5F))
HALF_WIDTH = "".join(chr(cp - 0xFEE0) for cp in range(0xFF02, 0xFF5F))


def to_half_width(c) -> Column:
    """Map full-width forms U+FF02..U+FF5E to ASCII; nothing else changes.

    This is deliberately not NFKC: U+FF01, U+3000 and katakana are untouched.
    """
    return F.translate(as_col(c), FULL_WIDTH, HALF_WIDTH)


def keep_alnum(c) -> Column:
    """Keep only ASCII letters and digits, case kept."""
    return F.regexp_replace(as_col(c), "[^A-Za-z0-9]", "")


def keep_letters(c) -> Column:
    """Keep only ASCII letters, case kept."""
    return F.regexp_replace(as_col(c), "[^A-Za-z]", "")


def strip_line_breaks(c) -> Column:
    """Remove carriage returns and line feeds."""
    return F.regexp_replace(as_col(c), "[\r\n]", "")


def safe_name(c, fallback: str = "UNKNOWN") -> Column:
    """Replace characters illegal in file names with '_'.

    A result that is empty or only underscores takes ``fallback``.
    """
    s = F.regexp_replace(as_col(c), ILLEGAL_NAME_CHARS, "_")
    return F.when(s.isNull() | (s == "") | s.rlike("^_+$"), F.lit(fallback)).otherwise(s)


def label_number(c) -> Column:
    """Digits right after the first '.' that is followed by a digit, else NULL.

    'Scriber No.8' gives '8'.
    """
    return F.regexp_substr(as_col(c), F.lit(r"(?<=\.)[0-9]+"))


def plain_decimal_text(c, max_decimals: int = 17) -> Column:
    """Shortest fixed-point text that reads back to the same double.

    Never uses an exponent, and a whole number keeps one decimal ('150.0').
    The number of decimals is the smallest k in 1..max_decimals whose '%.kf'
    rendering parses back to the value. A smaller number takes its digits from
    Spark's own text, with the decimal point moved.
    """
    x = as_col(c)

    def fmt(k):
        return F.call_function("format_string", F.concat(F.lit("%."), k.cast("string"), F.lit("f")), x)

    # Fast path: Spark's own text round-trips and is never shorter than the
    # shortest form, so without an exponent it is the shortest exactly when
    # one decimal fewer no longer reads back (or it has a single decimal).
    s = x.cast("string")
    decimals = F.length(F.substring_index(s, ".", -1))
    fast = ~s.contains("E") & ((decimals == 1) | (fmt(decimals - 1).try_cast("double") != x))
    k = F.array_min(F.filter(F.sequence(F.lit(1), F.lit(max_decimals)),
                             lambda k: fmt(k).try_cast("double") == x))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(fast, s).otherwise(
        F.coalesce(fmt(k), _without_exponent(s)))


def _without_exponent(s: Column) -> Column:
    """'-1.25E-19' as '-0.000...125'; text without a negative exponent stays."""
    digits = F.regexp_replace(F.regexp_replace(s, "E.*$", ""), r"[-.]|\.0$", "")
    zeros = F.repeat(F.lit("0"), F.regexp_extract(s, "E-([0-9]+)$", 1).try_cast("int") - 1)
    sign = F.when(s.startswith("-"), "-").otherwise("")
    return F.when(s.contains("E-"), F.concat(sign, F.lit("0."), zeros, digits)).otherwise(s)


def csv_field(c) -> Column:
    """One CSV field: quoted when it holds a comma, quote, CR or LF; NULL is empty."""
    s = as_col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(s.rlike('[,"\r\n]'), quoted).otherwise(s)


def csv_line(*cols) -> Column:
    """Join already rendered fields into one CSV line."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
