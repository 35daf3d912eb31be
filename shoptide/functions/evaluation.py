"""Column expressions that control how Spark plans a query."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, pmod


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute `column`.

    The optimizer pushes a filter below a projection by inlining each referenced column's
    expression, so a line would be split again for every field in the predicate. Filters are not
    pushed below a generator, and this one yields exactly one row per input row.
    """
    return explode_outer(array(column))


def single_partition_key(column: str) -> Column:
    """Return a constant window partition key for a DataFrame that is known to be small.

    The key is 0 wherever the integer `column` is not null. Spark would optimize away a literal,
    then warn in every micro-batch that the window has no partition defined.
    """
    return pmod(column, 1)
