"""Text expressions: stripping, digit extraction, entity decoding, formatting.

All of them are built-in Spark expressions, evaluated in the JVM.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() whitespace; Spark's trim() only removes spaces.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and newlines included."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits 0-9, in order."""
    return F.regexp_replace(c, r"[^0-9]", "")


def digits_as_long(c: Column) -> Column:
    """All ASCII digits joined, read as a bigint; no digits or overflow is NULL."""
    return digits_only(c).try_cast("bigint")


def first_digit_run(c: Column) -> Column:
    """The first run of ASCII digits as a bigint, or NULL when there is none."""
    return F.regexp_substr(c, F.lit("[0-9]+")).try_cast("bigint")


# A character reference with what may belong to its name, or text up to the next one.
_PIECES = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)|[^&]+|&"
#: Names that count without a semicolon, the longest first.
_BARE_NAMES = sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
#: Numeric references to 128-159 mean what these bytes are in Windows-1252.
_C1 = "".join(map(chr, range(0x80, 0xA0)))
_C1_MEANING = "".join(bytes([ord(c)]).decode("cp1252", "ignore") or c for c in _C1)


def _named_references() -> Column:
    """Map of all standard named references (``&eacute;``) to their characters."""
    pairs = [f"&{name}\x02{text}" for name, text in sorted(html5.items())]
    return F.str_to_map(F.lit("\x01".join(pairs)), F.lit("\x01"), F.lit("\x02"))


def _code_point_text(code: Column) -> Column:
    """The character of a numeric reference body ('273' or 'x1EA1'), via its UTF-16 code units."""
    hexa = F.lower(code).startswith("x")
    number = F.regexp_replace(code, "^[xX]?0*(?=.)", "")
    cp = F.when(F.length(number) > 8, F.lit(None)).when(hexa, F.conv(number, 16, 10)).otherwise(number).try_cast("bigint")
    v = cp - F.lit(0x10000)
    pair = F.concat(F.hex(F.lit(0xD800) + F.shiftright(v, 10)), F.hex(F.lit(0xDC00) + v.bitwiseAND(F.lit(0x3FF))))
    units = F.when(cp < 0x10000, F.lpad(F.hex(cp), 4, "0")).otherwise(pair)
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    return F.coalesce(F.when(valid, F.translate(F.decode(F.unhex(units), "UTF-16BE"), _C1, _C1_MEANING)), F.lit("\ufffd"))


def _decode_piece(piece: Column, in_attribute: bool) -> Column:
    numeric = _code_point_text(F.regexp_extract(piece, "^&#([^;]*)", 1))
    decoded = F.try_element_at(_named_references(), piece)
    if not in_attribute:
        # '&notit;' is no name, but begins with one; '&amp=' has one before the sign.
        bare = F.regexp_extract(piece, f"^&(?:{'|'.join(_BARE_NAMES)})", 0)
        decoded = F.coalesce(decoded, F.concat(F.try_element_at(_named_references(), bare), F.substring(piece, F.length(bare) + 1, F.length(piece))))
    return (F.when(F.startswith(piece, F.lit("&#")) & (F.length(piece) > 2), numeric)
            .when(F.startswith(piece, F.lit("&")), F.coalesce(decoded, piece)).otherwise(piece))


def decode_entities(c: Column, in_attribute: bool = False) -> Column:
    """Decode numeric and named character references by the HTML standard, each exactly once.

    What a reference stands for isn't decoded again, so ``&amp;lt;`` gives
    ``&lt;``; unknown names stay as written.  Some names count without a
    semicolon, in attributes only if no letter, digit or ``=`` follows.  Text without
    ``&`` (nearly all of it) skips the decoding.  The input is bound once as
    a lambda variable, so an expensive input expression is not evaluated
    again for each use (Spark does not share repeated subexpressions inside
    array lambdas).
    """
    def decode(x: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(x, F.lit(_PIECES), 0), lambda piece: _decode_piece(piece, in_attribute))
        return F.when(F.contains(x, F.lit("&")), F.array_join(pieces, "")).otherwise(x)

    return F.get(F.transform(F.array(c), decode), 0)


def format_thousands(c: Column) -> Column:
    """Truncate toward zero and write with ',' between groups of three digits.

    Whole numbers are written digit by digit, also those that a double can't hold.
    """
    whole = F.regexp_like(c.cast("string"), F.lit(r"^-?[0-9]+\z"))
    return F.format_number(F.when(whole, c.try_cast("bigint")).otherwise(c.try_cast("double").try_cast("bigint")), 0)
