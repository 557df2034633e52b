"""Column expressions for mapping codes and binning numbers into labelled, ordered categories."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import ColumnOrName, as_column, finite


def look_up(code: ColumnOrName, labels: Mapping) -> Column:
    """Map each code to its label, returning null for unmapped codes."""
    if not labels:
        return F.lit(None)
    map_args = [F.lit(item) for entry in labels.items() for item in entry]
    return F.try_element_at(F.create_map(*map_args), as_column(code))


def recode(value: ColumnOrName, replacements: Mapping) -> Column:
    """Replace values found in ``replacements``, leaving all others unchanged."""
    return F.coalesce(look_up(value, replacements), as_column(value))


def position_in(value: ColumnOrName, order: Sequence) -> Column:
    """Return the value's 1-based position in ``order``, or null if it is not listed."""
    return look_up(
        value, {category: position for position, category in enumerate(order, start=1)}
    )


def cut(
    number: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    include_lowest: bool = False,
) -> Column:
    """Bin a number into right-closed intervals and return its label, or null if out of range.

    Labels default to the form ``(3,4]``. The lowest edge is excluded unless ``include_lowest``
    is set.
    """
    number = as_column(number)
    intervals = list(pairwise(edges))
    if not intervals or any(low >= high for low, high in intervals):
        raise ValueError("Give at least two edges, in increasing order")
    if labels is None:
        labels = [f"({low},{high}]" for low, high in intervals]
        if include_lowest:
            labels[0] = "[" + labels[0][1:]
    label_expr = F.when(
        number < edges[0] if include_lowest else number <= edges[0], None
    )
    for (_, high), label in zip(intervals, labels, strict=True):
        label_expr = label_expr.when(number <= high, label)
    return label_expr


def bin_lower_bound(number: ColumnOrName, width: int, last_bin_start: int) -> Column:
    """Return the lower bound of the fixed-width bin, or null for a negative or missing number."""
    number = finite(number)
    return F.when(number >= last_bin_start, last_bin_start).when(
        number >= 0, F.floor(number / width) * width
    )


def bin_label(number: ColumnOrName, width: int, last_bin_start: int) -> Column:
    """Return a bin label such as ``0-4`` or ``5-9``, or ``60+`` for the open-ended last bin."""
    start = bin_lower_bound(number, width, last_bin_start)
    range_label = F.format_string(
        "%d-%d", start, F.least(start + width, F.lit(last_bin_start)) - 1
    )
    return F.when(start == last_bin_start, f"{last_bin_start}+").when(
        start < last_bin_start, range_label
    )


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts like ``38.40%``, using integer arithmetic to round half up."""
    numerator, denominator = (
        as_column(count).cast("decimal(20, 0)") for count in (numerator, denominator)
    )
    basis_points = F.call_function(
        "div", numerator * 20_000 + denominator, F.nullif(denominator * 2, F.lit(0))
    )
    percent = (basis_points.cast("decimal(20, 0)") / 100).cast("decimal(20, 2)")
    return F.concat(percent.cast("string"), F.lit("%"))
