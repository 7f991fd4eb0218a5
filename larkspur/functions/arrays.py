"""Array functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column) -> Column:
    """Median of a numeric array as a 32-bit float.

    The middle element for an odd length, the mean of the two middle ones for an even length,
    computed in double and rounded to float. An empty array or one holding NaN gives NaN; a NULL
    array or one holding a NULL element gives NULL.
    """
    ordered = F.array_sort(values)
    n = F.size(values)
    lower = F.element_at(ordered, F.floor((n - 1) / 2).cast("int") + 1)
    upper = F.element_at(ordered, F.floor(n / 2).cast("int") + 1)
    middle = F.when(n % 2 == 1, lower).otherwise((lower + upper) / F.lit(2.0))
    nan = F.lit(float("nan"))
    return (
        F.when(values.isNull(), F.lit(None))
        .when(F.exists(values, lambda x: x.isNull()), F.lit(None))
        .when(n == 0, nan)
        .when(F.exists(values, lambda x: F.isnan(x)), nan)
        .otherwise(middle)
        .cast("float")
    )
