"""String cleaning, matching and aggregation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.expressions import Expr, any_of, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Expr) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes plain spaces only."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def blank_to_null(text: Expr) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def first_non_empty(*labels: Expr, default: str) -> Column:
    """Return the first label that is neither null nor empty, or ``default`` if there is none."""
    return F.coalesce(*map(blank_to_null, labels), F.lit(default))


def contains_any_token(text: Expr, tokens: Iterable[str]) -> Column:
    """Check whether the text contains any of the tokens as a case-insensitive substring."""
    lowercase_text = F.lower(as_column(text))
    return any_of(lowercase_text.contains(token.lower()) for token in tokens)


def concat_distinct(label: Expr, separator: str = ",") -> Column:
    """Aggregate a group's distinct labels into a sorted, delimited string; null if there are none.

    Intended for low-cardinality values such as currencies or channels. Duplicates are dropped before the shuffle.
    """
    labels = F.sort_array(F.collect_set(as_column(label)))
    return F.when(F.size(labels) > 0, F.array_join(labels, separator))
