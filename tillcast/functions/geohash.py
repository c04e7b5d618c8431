"""Geohash encoding using integer arithmetic on columns.

Each coordinate is quantised to a high-resolution cell index with a single division. Each geohash
character then interleaves three bits of one axis with two of the other. The expressions are built
as SQL strings so that the column function and the registered SQL function share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Four characters give a cell of about 39 by 20 km; eighteen give about a micrometre.
AREA_CHARS = 4
MAX_CHARS = 18

_AXIS_BITS = MAX_CHARS * 5 // 2


def _interleave_bits(leading_bits: int, trailing_bits: int) -> int:
    """Interleave a 3-bit and a 2-bit value. Parsing binary as base 4 spaces out the bits."""
    return int(f"{leading_bits:b}", 4) + 2 * int(f"{trailing_bits:b}", 4)


# Each character splits its cell into 8 by 4 subcells; these are their digits in row-major order.
_PART_DIGITS = "".join(
    ALPHABET[_interleave_bits(row, col)] for row in range(8) for col in range(4)
)


def _axis_index_sql(degrees: str, limit: int) -> str:
    """Build SQL for the cell index on an axis from ``-limit`` to ``limit``.

    The cell width is 45 times a power of two. Dividing by it never rounds a double across an
    integer boundary, so the result is exact even right next to a cell boundary.
    """
    midpoint = 1 << (_AXIS_BITS - 1)
    return (
        f"CASE WHEN isnan({degrees}) OR {degrees} < -{limit} THEN 0L"
        f" WHEN {degrees} >= {limit} THEN {2 * midpoint - 1}L"
        f" ELSE floor({degrees} / {limit / midpoint!r}D) + {midpoint}L END"
    )


def _validate_precision(chars: int) -> None:
    if not 1 <= chars <= MAX_CHARS:
        raise ValueError(f"a geohash has 1 to {MAX_CHARS} characters, got {chars}")


def geohash_sql(lat: str, lng: str, chars: int = AREA_CHARS) -> str:
    """Build SQL that computes a geohash from latitude and longitude SQL expressions."""
    _validate_precision(chars)
    axes = (_axis_index_sql(lng, 180), _axis_index_sql(lat, 90))
    digits = []
    for position in range(chars):
        leading = axes[position % 2]
        trailing = axes[1 - position % 2]
        shifts = [_AXIS_BITS - bits for bits in axis_bits(position + 1)]
        leading_bits = f"shiftright({leading}, {shifts[position % 2]}) & 7"
        trailing_bits = f"shiftright({trailing}, {shifts[1 - position % 2]}) & 3"
        digits.append(
            f"get(split('{_PART_DIGITS}', ''), int(shiftleft({leading_bits}, 2) | ({trailing_bits})))"
        )
    return f"concat({', '.join(digits)})"


def geohash(lat: str = "lat", lng: str = "lng", chars: int = AREA_CHARS) -> Column:
    """Return the geohash of the named coordinate columns, or null if either is null.

    Points on a boundary map to the upper cell, out-of-range values are clamped to the edge cell,
    and NaN maps to the lowest cell.
    """
    return F.expr(geohash_sql(f"`{lat}`", f"`{lng}`", chars))


def axis_bits(chars: int) -> tuple[int, int]:
    """Return the number of longitude and latitude bits in a geohash of length ``chars``."""
    return (5 * chars + 1) // 2, 5 * chars // 2


def geohash_column_index(lng: str = "lng", chars: int = AREA_CHARS) -> Column:
    """Return the column index of a geohash cell, counted eastwards from longitude -180."""
    _validate_precision(chars)
    return F.shiftright(
        F.expr(_axis_index_sql(f"`{lng}`", 180)), _AXIS_BITS - axis_bits(chars)[0]
    )


def geohash_row_index(lat: str = "lat", chars: int = AREA_CHARS) -> Column:
    """Return the row index of a geohash cell, counted northwards from the south pole."""
    _validate_precision(chars)
    return F.shiftright(
        F.expr(_axis_index_sql(f"`{lat}`", 90)), _AXIS_BITS - axis_bits(chars)[1]
    )
