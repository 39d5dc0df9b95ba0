"""Number parsing for receipt text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import schemas as S

# Pack-size patterns: the case-sensitive default and the lenient opt-in.
STRICT_PACK = r"(\d+(?:[.,]\d+)?)(g|kg|ml|l)"
LENIENT_PACK = r"(?i)(\d+(?:[.,]\d+)?)\s?(kg|g|ml|l)(?!\p{L})"

_PLAIN = r"^\s*([+-]?\d+(?:\.\d+)?)\s*$"

# The same with one comma in place of the dot.
COMMA_NUMBER = r"^\s*[+-]?\d+,\d+\s*$"


def _to_decimal(text: Column, dtype: str) -> Column:
    return text.try_cast(dtype)


def is_blank(c: Column) -> Column:
    """Null, empty or white space only."""
    return c.isNull() | c.rlike(r"^\s*$")


def is_plain_number(c: Column) -> Column:
    """Optional sign, digits, optional dot fraction; surrounding white space allowed."""
    return c.rlike(_PLAIN)


def plain_number(c: Column, dtype: str = "decimal(18,6)") -> Column:
    """A plain decimal number read into ``dtype``; anything else is null."""
    return _to_decimal(F.nullif(F.regexp_extract(c, _PLAIN, 1), F.lit("")), dtype)


def decimal_comma_number(c: Column) -> Column:
    """Quantity text with ',' read as '.', into decimal(18,6); junk is null.

    Extra fraction digits round half-up. Inner spaces ('1 000') are junk.
    """
    return plain_number(F.translate(c, ",", "."), "decimal(18,6)")


def pack_kg(name: Column, pattern: str = STRICT_PACK) -> Column:
    """Pack size in kilograms from the leftmost match of ``pattern`` in a name.

    g and ml are divided by 1000, kg and l are kept (a litre counts as a kilogram).
    Multipacks ('4x500ml') are not multiplied. No match gives null.
    """
    number = F.regexp_extract(name, pattern, 1)
    unit = F.lower(F.regexp_extract(name, pattern, 2))
    value = _to_decimal(F.translate(F.nullif(number, F.lit("")), ",", "."), "decimal(18,6)")
    kg = (F.when(unit.isin("g", "ml"), value / F.lit(1000))
          .when(unit.isin("kg", "l"), value))
    return kg.try_cast(S.MASS)
