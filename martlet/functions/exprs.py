"""Column expressions shared by the reports, the mart loads and the validators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
RATE = DecimalType(4, 3)
LINE_TOTAL = DecimalType(38, 6)
LINE_AMOUNT = DecimalType(38, 7)

# Largest discount the mart accepts on a line or an order.
DISCOUNT_CAP = Decimal("0.5")

# Smallest price a mart line may carry.
MONEY_CENT = Decimal("0.01")


def ts(value) -> Column:
    """A zone-less timestamp literal.

    ``lit(datetime)`` would be a zoned timestamp, so text is cast to
    ``timestamp_ntz`` instead, which matches how the source files store time.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def resolve_instant(value=None) -> Column:
    """``as_of`` as a literal; ``None`` means the current time in UTC, fixed once."""
    if value is None:
        value = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    return ts(value)


def day_start(value) -> Column:
    """Midnight starting the given date or timestamp's day, as a timestamp."""
    return F.to_date(ts(value) if not isinstance(value, Column) else value).cast("timestamp_ntz")


def hours_crossed(start: Column, end: Column) -> Column:
    """Hour boundaries crossed going from ``start`` to ``end`` (negative backwards).

    From 23:59 to 00:01 this is 1, not 0 as an elapsed-time difference gives.
    It is computed on calendar fields so no time zone can shift it.
    """
    return (F.datediff(F.to_date(end), F.to_date(start)) * 24 + F.hour(end) - F.hour(start)).cast("int")


def days_crossed(start: Column, end: Column) -> Column:
    """Midnights crossed going from ``start`` to ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("int")


def week_start(instant: Column, first_day: int = 1) -> Column:
    """Midnight of the week's first day on or before ``instant``'s date.

    ``first_day`` follows ``dayofweek``: 1 is Sunday (the default), 2 Monday.
    """
    d = F.to_date(instant)
    back = (F.dayofweek(d) - F.lit(first_day) + 7) % 7
    return F.date_sub(d, back).cast("timestamp_ntz")


def valid_at(start: Column, end: Column, instant: Column) -> Column:
    """On sale at ``instant``: start ≤ instant < end, a NULL bound being open."""
    return F.coalesce(start <= instant, F.lit(True)) & F.coalesce(end > instant, F.lit(True))


def ended_by(end: Column, instant: Column) -> Column:
    """The sell-end date has passed: not NULL and at or before ``instant``."""
    return end.isNotNull() & (end <= instant)


def same_text(col: Column, value: str) -> Column:
    """Equality ignoring case and trailing spaces; NULL never matches."""
    return F.lower(F.rtrim(col)) == F.lower(F.rtrim(F.lit(value)))


def like_contains(col: Column, fragment: str) -> Column:
    """``col`` contains ``fragment`` ignoring case; ``%`` and ``_`` stay wildcards."""
    pattern = "%" + fragment.replace("\\", "\\\\") + "%"
    return col.ilike(pattern)


def short_promo_code(description: Column, offer_id: Column, blank_is_code: bool) -> Column:
    """Report promo code: the offer description without spaces, first 12 characters.

    A missing offer row or NULL description gives ``SO<offer id>``. With
    ``blank_is_code`` false a description of spaces only gives ``''``; with it
    true the empty text also falls back to ``SO<offer id>``.
    """
    code = F.substring(F.replace(description, F.lit(" "), F.lit("")), 1, 12)
    if blank_is_code:
        code = F.nullif(code, F.lit(""))
    return F.coalesce(code, F.concat(F.lit("SO"), offer_id.cast("string")))


def long_promo_code(category: Column, offer_type: Column, offer_found: Column) -> Column:
    """Mart promo code: ``CATEGORY-TYPE`` upper-cased, spaces removed, 32 characters.

    NULL parts read as empty; a line with no offer row gets ``-``.
    """
    joined = F.concat(F.coalesce(category, F.lit("")), F.lit("-"), F.coalesce(offer_type, F.lit("")))
    code = F.substring(F.replace(F.upper(joined), F.lit(" "), F.lit("")), 1, 32)
    return F.when(offer_found, code).otherwise(F.lit("-"))


def capped(value: Column, cap=DISCOUNT_CAP) -> Column:
    """``value`` capped from above; NULL stays NULL (``least`` would give the cap)."""
    return F.when(value > F.lit(cap), F.lit(cap)).otherwise(value)


def exact_ratio(num: Column, den: Column, scale: int, num_scale: int, den_scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Dividing decimals first rounds the quotient at Spark's own scale, and
    rounding that again can be off by one unit (0.01249996 becomes 0.013).
    The first estimate is therefore corrected with exact decimal products:
    the right answer ``q`` satisfies ``q - h ≤ |num/den| < q + h`` for
    ``h`` half a unit, and a wrong estimate is off by one unit at most.

    Operands are narrowed to ``decimal(28, num_scale)`` and
    ``decimal(24, den_scale)`` so that every product stays within 38 digits
    and is computed without loss; per-order sums are far below those bounds.
    Returns NULL when ``den`` is zero, either side is NULL, or the quotient
    has more than nine integer digits.
    """
    unit = Decimal(1).scaleb(-scale)
    half = unit / 2
    n = F.abs(num).cast(DecimalType(28, num_scale))
    d = F.abs(F.nullif(den, F.lit(0))).cast(DecimalType(24, den_scale))
    q = F.round(n / d, scale).try_cast(DecimalType(9 + scale, scale))
    too_high = (q - F.lit(half)) * d > n
    too_low = (q + F.lit(half)) * d <= n
    fixed = F.when(too_high, q - F.lit(unit)).when(too_low, q + F.lit(unit)).otherwise(q)
    negative = (num < 0) != (den < 0)
    return F.when(negative, -fixed).otherwise(fixed)


def store_first_name(store_name: Column, first: Column, last: Column) -> Column:
    """Store name, else first + ' ' + last; NULL when either part is NULL."""
    return F.coalesce(store_name, F.concat(first, F.lit(" "), last))


def store_first_lenient_name(store_name: Column, first: Column, last: Column) -> Column:
    """Store name, else first and last joined by a space with NULL parts empty."""
    return F.coalesce(store_name, F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))


def person_first_name(store_name: Column, first: Column, last: Column) -> Column:
    """First + ' ' + last when both are present, else the store name."""
    return F.coalesce(F.concat(first, F.lit(" "), last), store_name)


NAME_RULES = {
    "store_first": store_first_name,
    "store_first_lenient": store_first_lenient_name,
    "person_first": person_first_name,
}

# Order status codes and their names in the mart.
STATUS_NAMES = {1: "InProcess", 2: "Approved", 3: "Backordered", 4: "Rejected", 5: "Shipped"}


def status_desc(status: Column) -> Column:
    """Status code to its name; anything else, NULL included, is ``Unknown``."""
    out = None
    for code, name in STATUS_NAMES.items():
        out = (F.when(status == code, F.lit(name)) if out is None else out.when(status == code, F.lit(name)))
    return out.otherwise(F.lit("Unknown"))


def channel(online: Column) -> Column:
    """Sales channel: ``AWD`` for the online shop, ``B2B`` for resellers."""
    return F.when(online, F.lit("AWD")).otherwise(F.lit("B2B"))
