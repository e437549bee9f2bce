"""Deterministic monetary arithmetic that is independent of row order.

Amounts are doubles, and floating-point addition rounds at every step, so a plain sum varies with partitioning
and equal totals may not compare equal. Integer-valued doubles add exactly, so these helpers compute in units of
1/10,000 of a dollar. Totals are exact up to 900 billion dollars, at the speed of double arithmetic. Larger amounts
and those with more decimal places fall back to double precision, where a decimal type would overflow or round.
"""

_UNITS_PER_DOLLAR = "10000D"
_STEPS_PER_UNIT = f"{2**30}D"


def to_units(amount: str) -> str:
    """Convert dollars to 1/10,000-dollar units. The result is integer-valued for up to four decimal places."""
    scaled = f"({amount}) * {_UNITS_PER_DOLLAR}"
    return f"if(rint({scaled}) / {_UNITS_PER_DOLLAR} = ({amount}), rint({scaled}), {scaled})"


def from_units(units: str) -> str:
    """Convert 1/10,000-dollar units to dollars."""
    return f"(({units}) / {_UNITS_PER_DOLLAR})"


def _sum(value: str, where: str | None) -> str:
    return f"sum({value}) FILTER (WHERE {where})" if where else f"sum({value})"


def exact_sum(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` over the rows matching ``where``, returning null if there are no values."""
    return from_units(_sum(to_units(amount), where))


def high_precision_sum(amount: str, where: str | None = None) -> str:
    """Sum like :func:`exact_sum`, for computed prices with more than four decimal places.

    Fractional units are quantized to steps of about 1e-13 dollars so that they are also summed as integers.
    """
    units = to_units(amount)
    remainder = f"rint(({units} - rint({units})) * {_STEPS_PER_UNIT})"
    return from_units(
        f"{_sum(f'rint({units})', where)} + {_sum(remainder, where)} / {_STEPS_PER_UNIT}"
    )


def sum_or_zero(amount: str, where: str | None = None) -> str:
    """Sum like :func:`exact_sum`, returning 0 if there are no values."""
    return f"coalesce({exact_sum(amount, where)}, 0D)"


def mean(amount: str, where: str | None = None) -> str:
    """Average the non-null amounts over the rows matching ``where``, returning null if there are none."""
    return f"try_divide({exact_sum(amount, where)}, {_sum(f'int({amount} IS NOT NULL)', where)})"


def array_sum(array: str, amount: str, where: str = "true") -> str:
    """Sum ``amount`` over the array elements matching ``where``, returning null if there are no values.

    Both expressions refer to the current element as ``it``.
    """
    merge_expr = f"if({where} AND {amount} IS NOT NULL, coalesce(subtotal, 0D) + {to_units(amount)}, subtotal)"
    return from_units(
        f"aggregate({array}, double(NULL), (subtotal, it) -> {merge_expr})"
    )


def difference(amount: str, other: str) -> str:
    """Compute ``amount - other``."""
    return from_units(f"{to_units(amount)} - {to_units(other)}")


def ratio(numerator: str, denominator: str) -> str:
    """Divide two amounts so that equal fractions yield the same double. A zero denominator yields null."""
    return f"try_divide({to_units(numerator)}, {to_units(denominator)})"
