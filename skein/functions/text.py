"""Column expressions for text: tokens, characters, clean-up variants, case conversion, term lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a token: one CJK unified ideograph alone, or a maximal run of other Unicode letters and digits
TOKEN_PATTERN = r"[\x{4E00}-\x{9FFF}]|[\p{L}\p{N}&&[^\x{4E00}-\x{9FFF}]]+"
# pieces covering a whole text in order: tokens and the runs of characters between them
PIECE_PATTERN = TOKEN_PATTERN + r"|[^\p{L}\p{N}]+"
# white space for plain word splitting: Java white space, Unicode separators, and the
# information separators and next-line character that Unicode also treats as spaces
WHITESPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"
# any character that is not white space in the sense above
NON_WHITESPACE = r"[^\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# one code point, line terminators included
CODE_POINT = r"(?s)."


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text (empty array for empty text, null for null)."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def pieces(text: Column) -> Column:
    """Tokens and in-between runs, in order, together spelling the whole text."""
    return F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)


def is_token(piece: Column) -> Column:
    return piece.rlike(r"^[\p{L}\p{N}]")


def whitespace_terms(text: Column) -> Column:
    """Runs of non-white-space characters, case kept."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def code_points(text: Column) -> Column:
    """The code points of a text as one-character strings."""
    return F.regexp_extract_all(text, F.lit(CODE_POINT), 0)


def digits_only(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def mask_digits(text: Column, mask: str = "*") -> Column:
    return F.regexp_replace(text, r"[0-9]", mask)


def digits_and_lower(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9a-z]", "")


def squeeze_spaces(text: Column) -> Column:
    """Trim white space (space, tab, CR, LF, U+3000) and collapse inner runs to one space."""
    ws = r"[ \t\r\n\x{3000}]"
    return F.regexp_replace(F.regexp_replace(text, rf"^{ws}+|{ws}+\z", ""), rf"{ws}+", " ")


def camel_case(label: Column, upper_first: bool = False) -> Column:
    """Hyphen or underscore separated label to lower (or upper) camel case."""
    parts = F.filter(F.split(label, r"[_\-]"), lambda p: p != "")

    def cap(p: Column) -> Column:
        return F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))

    if upper_first:
        return F.array_join(F.transform(parts, cap), "")
    return F.array_join(F.transform(parts, lambda p, i: F.when(i == 0, F.lower(p)).otherwise(cap(p))), "")


def term_list(text: Column, sep: str = ",") -> Column:
    """Split a separated list, trim white space off each part, drop empty parts; empty array for null."""
    parts = F.transform(F.split(text, sep), lambda p: F.regexp_replace(p, r"^[\s\p{Z}]+|[\s\p{Z}]+\z", ""))
    return F.coalesce(F.filter(parts, lambda p: p != ""), F.array().cast("array<string>"))
