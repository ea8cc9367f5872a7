"""Conversions of online-retail text fields into typed bronze values.

All are built-in Column expressions, so they run inside whole-stage codegen.
None depends on the session time zone or on ANSI mode: a failed conversion
yields NULL through ``try_*`` functions, and callers turn a NULL from a
non-missing input into a reported problem.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing value" in the CSV exports, matched exactly and
# case-sensitively (the default missing-value markers of the pandas reader the
# exports were designed for).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Day-month-year hour:minute, each part with optional zero padding.
INVOICE_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """A missing-value token becomes NULL; any other text is kept untrimmed."""
    c = _c(c)
    return F.when(~c.isin(NA_TOKENS), c)


def is_decimal_text(c: Column | str) -> Column:
    return _c(c).rlike(DECIMAL_PATTERN)


def to_int_nullable(c: Column | str) -> Column:
    """Decimal text truncated toward zero to bigint; NULL if missing or invalid.

    Goes through decimal(38,18) so that ``17850.0`` gives 17850 and ``-2.9``
    gives -2 without the rounding or precision loss of a double.
    """
    v = na_to_null(c)
    return F.when(is_decimal_text(v), v.try_cast("decimal(38,18)").try_cast("bigint"))


def to_int_required(c: Column | str) -> Column:
    """As :func:`to_int_nullable`; callers treat a NULL result as a failure."""
    return to_int_nullable(c)


def to_double(c: Column | str) -> Column:
    """Decimal text to double, unrounded; NULL if missing or invalid."""
    v = na_to_null(c)
    return F.when(is_decimal_text(v), v.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """``d-M-yyyy H:m`` text to a zoneless timestamp; NULL if not a real time.

    Built from its parts with ``try_make_timestamp_ntz``, so no time zone or
    daylight-saving rule can move it.
    """
    v = na_to_null(c)

    def part(i: int) -> Column:
        return F.regexp_extract(v, INVOICE_DATE_PATTERN, i).cast("int")

    return F.when(
        v.rlike(INVOICE_DATE_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )


def convert_sales(prefix: str = "") -> list[Column]:
    """The eight typed online_retail columns from raw text columns."""
    def col(n: str) -> Column:
        return F.col(f"{prefix}{n}")

    return [
        na_to_null(col("InvoiceNo")).alias("InvoiceNo"),
        na_to_null(col("StockCode")).alias("StockCode"),
        na_to_null(col("Description")).alias("Description"),
        to_int_required(col("Quantity")).alias("Quantity"),
        parse_timestamp(col("InvoiceDate")).alias("InvoiceDate"),
        to_double(col("UnitPrice")).alias("UnitPrice"),
        to_int_nullable(col("CustomerID")).alias("CustomerID"),
        na_to_null(col("Country")).alias("Country"),
    ]


def _problem(field: str, problem: str, value: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem"), value.alias("value"))


def _sales_checks(prefix: str) -> list[tuple[Column, Column]]:
    """What makes a raw sales record bad, each condition with the problem that it means."""
    from ..schemas import SALES_FIELDS

    def col(n: str) -> Column:
        return F.col(f"{prefix}{n}")

    checks = [(col(n).isNull(), _problem(n, "short", F.lit(None).cast("string"))) for n in SALES_FIELDS]
    q, d = col("Quantity"), col("InvoiceDate")
    checks.append((q.isNotNull() & na_to_null(q).isNull(), _problem("Quantity", "required", q)))
    for name, conv in (("Quantity", to_int_required), ("UnitPrice", to_double), ("CustomerID", to_int_nullable)):
        raw = col(name)
        checks.append((na_to_null(raw).isNotNull() & conv(raw).isNull(), _problem(name, "number", raw)))
    checks.append((na_to_null(d).isNotNull() & parse_timestamp(d).isNull(), _problem("InvoiceDate", "date", d)))
    return checks


def is_good_sale(prefix: str = "") -> Column:
    """Whether :func:`sales_problems` finds nothing. Much cheaper, as no problem is described."""
    return ~reduce(or_, [bad for bad, _ in _sales_checks(prefix)])


def sales_problems(prefix: str = "") -> Column:
    """Every field of a raw sales record that the strict load cannot convert.

    An array of ``struct<field, problem, value>``: ``short`` for a NULL field
    (the record had too few fields), ``required`` for a missing Quantity,
    ``number`` for non-numeric Quantity, UnitPrice or CustomerID, ``date`` for
    an InvoiceDate that is not a real day-month-year hour:minute time.
    """
    return F.filter(F.array(*[F.when(bad, problem) for bad, problem in _sales_checks(prefix)]), lambda x: x.isNotNull())
