"""Text functions: keys, words, case and character-set repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import as_column, as_value


def concat_key(sep: str, *parts) -> Column:
    """Join parts with ``sep``; null when any part is null (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(as_value(part) if not isinstance(part, str) else as_column(part))
    return F.concat(*pieces)


def leading_word(token) -> Column:
    """Lower-case a token and keep its leading run of ``a-z`` and apostrophes.

    ``It's`` gives ``it's``, ``well-known`` gives ``well``, ``café`` gives
    ``caf`` and ``(see`` gives the empty string.
    """
    return F.regexp_extract(F.lower(as_column(token)), r"^[a-z']+", 0)


def split_item(text, pattern: str, index: int) -> Column:
    """The zero-based ``index``-th piece of ``text`` split on a regex; null if absent."""
    return F.get(F.split(as_column(text), pattern), index)


def contains_any(texts: list, terms: list[str], ignore_case: bool = True) -> Column:
    """True when any of ``texts`` contains any of ``terms`` as a substring.

    With ``ignore_case`` both sides are compared after Unicode lower-casing.
    A null text never matches.
    """
    hits = []
    for text in texts:
        c = as_column(text)
        if ignore_case:
            c = F.lower(c)
        for term in terms:
            needle = F.lower(F.lit(term)) if ignore_case else F.lit(term)
            hits.append(F.coalesce(c.contains(needle), F.lit(False)))
    out = F.lit(False)
    for hit in hits:
        out = out | hit
    return out


def _cp1252_repairs() -> tuple[str, str]:
    """Characters that differ when Windows-1252 bytes are decoded as ISO-8859-1.

    Bytes 0x80-0x9F are C1 control characters in ISO-8859-1 but mostly
    printable symbols in Windows-1252; the pairs come from Python's codec.
    """
    wrong, right = [], []
    for byte in range(0x80, 0xA0):
        try:
            decoded = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        wrong.append(chr(byte))
        right.append(decoded)
    return "".join(wrong), "".join(right)


CP1252_AS_LATIN1, CP1252_CHARS = _cp1252_repairs()


def latin1_to_cp1252(text) -> Column:
    """Repair text that was read as ISO-8859-1 but written in Windows-1252."""
    return F.translate(as_column(text), CP1252_AS_LATIN1, CP1252_CHARS)
