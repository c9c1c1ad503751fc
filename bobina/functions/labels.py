"""Supplier labels of receipt books: ``'100001 / Papel Sul'`` or ``'100001 - Papel Sul'``.

The code is the first six characters, trimmed. The name is the text after the first ``' / '``;
without one, the text from the 10th character on (the width of ``'123456 - '``) when the label has
at least 10 characters; otherwise the whole label. Case, accents and inner blanks are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bobina.functions.text import strip_ws

CODE_WIDTH = 6
NAME_START = 10
NAME_SEPARATOR = " / "


def supplier_code(label: Column) -> Column:
    """Six-character supplier code of a label; NULL label gives NULL."""
    return strip_ws(F.substring(strip_ws(label), 1, CODE_WIDTH))


def supplier_name(label: Column) -> Column:
    """Supplier name part of a label; NULL label gives NULL."""
    text = strip_ws(label)
    after_separator = F.element_at(F.split(text, NAME_SEPARATOR, 2), 2)
    return (
        F.when(F.instr(text, NAME_SEPARATOR) > 0, strip_ws(after_separator))
        .when(F.length(text) >= NAME_START, strip_ws(F.substring(text, NAME_START, 1 << 30)))
        .otherwise(text)
    )
