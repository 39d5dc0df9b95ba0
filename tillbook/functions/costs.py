"""Pieces, mass and net cost of a receipt line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import schemas as S


def _whole(q: Column) -> Column:
    return q == F.floor(q)


def pieces_whole_or_one(q: Column) -> Column:
    """JSON rule: a whole quantity is the piece count; fractional or missing gives 1."""
    return F.when(q.isNotNull() & _whole(q), q.try_cast("int")).otherwise(F.lit(1))


def pieces_floor(q: Column) -> Column:
    """CSV rule: the quantity rounded down; null stays null."""
    return F.floor(q).try_cast("int")


def pieces(q: Column, rule: str) -> Column:
    return pieces_floor(q) if rule == "floor" else pieces_whole_or_one(q)


def json_mass(q: Column, unit_kg: Column, amount_ps: Column) -> Column:
    """Pack size times pieces; else a fractional quantity; else 0."""
    return (F.when(unit_kg.isNotNull(), unit_kg * amount_ps)
            .when(q.isNotNull() & ~_whole(q), q)
            .otherwise(F.lit(0))).try_cast(S.MASS)


def csv_mass(q: Column) -> Column:
    """A fractional quantity is the mass of weighed goods; whole gives 0; null stays null."""
    return F.when(q.isNull(), F.lit(None)).when(_whole(q), F.lit(0)).otherwise(q).try_cast(S.MASS)


def json_net_cost(total: Column, discount_value: Column, is_discount: Column) -> Column:
    """(total - discount) / 100 when a discount flag is present (true or false), else total / 100.

    Values are hundredths, so the result is exact to two places.
    """
    gross = total.cast("decimal(20,0)")
    net = F.when(is_discount.isNotNull(), gross - discount_value.cast("decimal(20,0)")).otherwise(gross)
    return (net / F.lit(100)).try_cast(S.COST)


def discount_flag(is_discount: Column) -> Column:
    return F.when(is_discount.isNotNull(), F.lit("yes")).otherwise(F.lit("no"))


def json_saving(discount_value: Column, is_discount: Column) -> Column:
    """What an applied JSON discount saved, in currency units; 0 when none applies."""
    value = F.coalesce(discount_value, F.lit(0)).cast("decimal(20,0)")
    return F.when(is_discount.isNotNull(), value / F.lit(100)).otherwise(F.lit(0)).try_cast(S.COST)


def csv_net_cost(price: Column, discount_value: Column) -> Column:
    """price - |discount|, a missing discount counting 0; null price gives null."""
    return (price - F.abs(F.coalesce(discount_value, F.lit(0)))).try_cast(S.COST)


def csv_saving(discount_value: Column) -> Column:
    return F.abs(F.coalesce(discount_value, F.lit(0))).try_cast(S.COST)


def amount_in_base(cost: Column, ex_rate: Column) -> Column:
    """cost converted with the store's rate, rounded half-up to 2 places."""
    return F.round(cost * ex_rate, 2).try_cast(S.COST)
