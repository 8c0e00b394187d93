"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive ``withColumn`` expression.

    Predicate pushdown through a projection copies the expression into the filter. Spark does not
    push a filter on a generator's output below the generator, so a single-row generator evaluates
    the expression once, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expression))
