"""Order metrics derived from a receipt's cost: item count, order size and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName, as_column

# Receipts have no line items, so the item count is estimated from a flat unit price.
COST_PER_ITEM = 10.0
MAX_COST = (2**31 - 1) * COST_PER_ITEM

# Minimum item count for each order size, in ascending order.
MIN_ITEMS_BY_SIZE = {"Tiny": 1, "Small": 2, "Medium": 4, "Large": 11}
SIZES = tuple(MIN_ITEMS_BY_SIZE)
ERRONEOUS = "Erroneous"

# The report's count column for each order size.
COUNT_COLUMN = {
    "Erroneous": "erroneous_orders_data",
    "Tiny": "tiny_orders",
    "Small": "small_orders",
    "Medium": "medium_orders",
    "Large": "large_orders",
}
COUNT_COLUMNS = tuple(COUNT_COLUMN.values())


def items_count(cost: ColumnOrName = "total_cost") -> Column:
    """Estimate an order's item count: 0 for NaN, null for a null cost or 32-bit overflow."""
    return F.ceil(as_column(cost) / COST_PER_ITEM).try_cast("int")


def real_total_cost(
    cost: ColumnOrName = "total_cost", discount: ColumnOrName = "discount"
) -> Column:
    """Return the amount paid after applying ``discount``, a fraction of the cost."""
    cost = as_column(cost)
    return cost - cost * as_column(discount)


def order_size(num_items: ColumnOrName = "items_count") -> Column:
    """Return the size label for an item count, or Erroneous if it is null or less than one."""
    num_items = as_column(num_items)
    branches = [
        F.when(num_items >= MIN_ITEMS_BY_SIZE[size], size) for size in reversed(SIZES)
    ]
    return F.coalesce(*branches, F.lit(ERRONEOUS))


def size_counts() -> list[Column]:
    """Return aggregates that count orders per ``order_size``, aliased to the report columns."""
    return [
        F.expr(f"count_if(order_size = '{s}') AS {name}")
        for s, name in COUNT_COLUMN.items()
    ]


def summed_size_counts() -> list[Column]:
    """Return aggregates that sum the pre-aggregated order size counts."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]


def most_popular_size() -> Column:
    """Return the size with the highest count, excluding Erroneous. Ties go to the smaller size."""
    max_count = f"greatest({', '.join(COUNT_COLUMN[size] for size in SIZES)})"
    branches = " ".join(f"WHEN {COUNT_COLUMN[size]} THEN '{size}'" for size in SIZES)
    return F.expr(f"CASE {max_count} {branches} END")


def has_valid_cost() -> Column:
    """Check that the cost is positive and does not overflow the item count."""
    return F.expr(f"total_cost > 0 AND total_cost <= {MAX_COST}D")


def is_valid_sale() -> Column:
    """Check that a receipt counts as revenue: a valid cost and a discount between 0 and 1."""
    return has_valid_cost() & F.col("discount").between(0.0, 1.0)
