"""Text and value cleaning expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decompositions.

    Covers Latin-1 Supplement, Latin Extended-A/B and Additional: every letter whose
    canonical decomposition is one ASCII letter followed by combining marks.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base = decomposed[0]
        if len(decomposed) > 1 and base.isascii() and base.isalpha() and all(
            unicodedata.combining(m) for m in decomposed[1:]
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def squeeze_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (Unicode) and collapse inner runs to one space."""
    inner = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.regexp_replace(inner, r"^ | $", "")


def strip_accents(c: Column | str) -> Column:
    """Replace accented Latin letters by their base letter, however the accent is encoded."""
    return F.translate(F.regexp_replace(_col(c), r"(\p{IsLatin})\p{M}+", "$1"), ACCENTED, UNACCENTED)


def normalize_text(c: Column | str, case: str = "upper", accents: bool = True) -> Column:
    """Trim, collapse spaces, fold case (``upper``, ``lower`` or ``none``); empty becomes NULL.

    Case folding uses full Unicode case mapping.  With ``accents=False``
    accents are removed too.
    """
    out = squeeze_space(c)
    if not accents:
        out = strip_accents(out)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    return F.nullif(out, F.lit(""))


def domain_form(c: Column | str) -> Column:
    """The form under which spelling variants of a code compare equal.

    Trimmed, inner white space collapsed, accents removed, upper-cased.  An
    empty string keeps its empty form.
    """
    return F.upper(strip_accents(squeeze_space(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or only-space text; other values unchanged."""
    col = _col(c)
    return F.when(F.trim(col) != "", col)


def rescale_score(score: Column | str, lo: int, hi: int, scale: int = 10) -> Column:
    """``scale x (score - lo) / (hi - lo)`` rounded half up; NULL outside ``[lo, hi]``."""
    s = _col(score)
    exact = (s.cast("decimal(20,0)") - F.lit(lo)) * F.lit(scale) / F.lit(hi - lo)
    return F.when(s.between(lo, hi), F.round(exact, 0).cast("int"))
