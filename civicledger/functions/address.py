"""Contributor address expressions over the first element of ``addresses``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicledger.config import DEFAULT, Settings
from civicledger.functions.text import strip


def first_address(addresses: Column) -> Column:
    """The first address, or null for a null or empty list."""
    return F.get(addresses, 0)


def canonical_city(city: Column, settings: Settings = DEFAULT) -> Column:
    """Map the exact known misspellings of the home city to its spelling."""
    return F.when(city.isin(*settings.home_city_variants), F.lit(settings.home_city)).otherwise(city)


def _part(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def address_fields(addresses: Column, settings: Settings = DEFAULT) -> dict[str, Column]:
    """contributor_address, city, state and zip_code of the first address.

    street is ``strip(line1 + ' ' + line2)`` and tail is
    ``strip(city + ' ' + state + ' ' + zip)`` with the canonical city and ''
    for null parts; the address is ``street, tail`` when both are non-empty,
    else ''. Without an address all four values are ''.
    """
    a = first_address(addresses)
    city = canonical_city(a["city"], settings)
    street = strip(F.concat(_part(a["line1"]), F.lit(" "), _part(a["line2"])))
    tail = strip(F.concat(_part(city), F.lit(" "), _part(a["state"]), F.lit(" "), _part(a["zip"])))
    line = F.when((street != "") & (tail != ""), F.concat(street, F.lit(", "), tail)).otherwise(F.lit(""))
    missing = a.isNull()
    empty = F.lit("")
    return {
        "contributor_address": F.when(missing, empty).otherwise(line),
        "city": F.when(missing, empty).otherwise(city),
        "state": F.when(missing, empty).otherwise(a["state"]),
        "zip_code": F.when(missing, empty).otherwise(a["zip"]),
    }


def contributor_region(addresses: Column, settings: Settings = DEFAULT) -> Column:
    """Home city (whatever the state), elsewhere in the state, or out of state."""
    a = first_address(addresses)
    city = canonical_city(a["city"], settings)
    return (
        F.when(a.isNull(), F.lit(""))
        .when(city == settings.home_city, F.lit(settings.region_home))
        .when(a["state"] == settings.home_state, F.lit(settings.region_state))
        .otherwise(F.lit(settings.region_out))
    )


def _shortest_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in Python's notation.

    Spark prints doubles below 1e-3 or from 1e7 up in exponent form
    (``5.0E-4``, ``1.25E7``); Python keeps decimal notation from 1e-4 up to
    1e16 (``0.0005``, ``12500000.0``) and writes ``5e-05`` below that.
    """
    text = x.cast("string")
    is_exp = F.regexp_extract(text, r"^-?\d\.\d+E-?\d+$", 0) != ""
    sign = F.regexp_extract(text, r"^(-?)\d", 1)
    lead = F.regexp_extract(text, r"^-?(\d)\.", 1)
    frac = F.regexp_replace(F.regexp_extract(text, r"\.(\d+)E", 1), "0+$", "")
    exp = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.concat(lead, frac)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mant = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    tiny = F.concat(sign, mant, F.lit("e-"), F.lpad((-exp).cast("string"), 2, "0"))
    large = F.when(
        F.length(digits) <= exp + 1, F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit(".0"))
    ).otherwise(
        F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, F.lit(400)))
    )
    return (
        F.when(~is_exp, text)
        .when(exp >= -4, F.when(exp < 0, small).when(exp < 16, large).otherwise(text))
        .otherwise(tiny)
    )


def address_point(addresses: Column) -> Column:
    """``POINT (lon lat)`` of the first address; '' when a coordinate is missing or not a number."""
    a = first_address(addresses)
    # Spark also reads numbers with a type suffix or in hexadecimal, which are no coordinates.
    decimal = lambda c: F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))
    lon, lat = decimal(a["longitude"]), decimal(a["latitude"])
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(
        a.isNotNull() & finite(lon) & finite(lat),
        F.concat(F.lit("POINT ("), _shortest_decimal(lon), F.lit(" "), _shortest_decimal(lat), F.lit(")")),
    ).otherwise(F.lit(""))
