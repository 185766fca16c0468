"""Exact weight arithmetic.

Weights are whole grams, quantities whole units and percents whole numbers, so
the kilograms of a component, pct/100 x grams/1000 x qty, are an exact multiple
of 0.00001 kg. Sums are taken over these integer units of 1e-5 kg as decimals,
and rounding happens on integers, so results do not depend on row order or
partitioning and agree with any other engine that does the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_KG = 100_000


def _dec(col: Column, digits: int = 20) -> Column:
    return col.cast(f"decimal({digits},0)")


def component_units(pct: Column, grams: Column, qty: Column) -> Column:
    """pct x grams x qty: the kilograms of a material component in units of 1e-5 kg."""
    return (_dec(pct) * _dec(grams) * _dec(qty)).cast("decimal(38,0)")


def line_units(grams: Column, qty: Column) -> Column:
    """Gross kilograms of a sales line, grams x qty / 1000, in units of 1e-5 kg."""
    return (_dec(grams) * _dec(qty) * F.lit(100).cast("decimal(3,0)")).cast("decimal(38,0)")


def units_to_kg(units: Column) -> Column:
    """Kilograms as a double, unrounded."""
    return units.cast("double") / F.lit(float(UNITS_PER_KG))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact integral quotient of a non-negative decimal by a positive one; it may exceed a bigint."""
    num = _dec(num, 38)
    den = _dec(den, 38)
    return ((num - num % den) / den).cast("decimal(38,0)")


def units_to_rounded_kg(units: Column) -> Column:
    """Kilograms rounded half away from zero to 2 places, as a double."""
    hundredths = _floor_div(F.abs(units) + F.lit(500), F.lit(1000))
    signed = F.when(units < 0, -hundredths).otherwise(hundredths)
    return signed.cast("double") / F.lit(100.0)


def share_percent(part_units: Column, total_units: Column) -> Column:
    """100 x part / total rounded half away from zero to 2 places.

    Null unless total is above 0 and part is not null.
    """
    num = _dec(F.abs(part_units), 38) * F.lit(20000).cast("decimal(5,0)") + total_units
    den = total_units * F.lit(2).cast("decimal(1,0)")
    hundredths = _floor_div(num, den)
    signed = F.when(part_units < 0, -hundredths).otherwise(hundredths)
    return F.when(total_units > 0, signed.cast("double") / F.lit(100.0))
