"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits text into maximal runs of letters or digits and runs of anything
# else; together the runs spell the whole text.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(col: Column) -> Column:
    """Upper-case the first character of every run of letters or digits and
    lower-case the rest; other characters stay ('e-wallet' -> 'E-Wallet',
    'PayPal' -> 'Paypal', "o'neil" -> "O'Neil"). Spark's initcap only splits
    on spaces, which would give 'E-wallet'."""
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def upper_case(col: Column) -> Column:
    """Full Unicode upper case; spaces are kept."""
    return F.upper(col)
