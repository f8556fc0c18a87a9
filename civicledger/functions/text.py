"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space. Trimming a set of characters looks at the ends of a text only, a pattern at all of it.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def remove_text(c: Column, text: str) -> Column:
    """Remove every occurrence of ``text`` (case-sensitive); null stays null."""
    return F.replace(c, F.lit(text), F.lit(""))


def form_number(form_name: Column, prefix: str = "FPPC") -> Column:
    """Bare form number of a form name such as ``FPPC460``."""
    return remove_text(form_name, prefix)
