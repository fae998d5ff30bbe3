"""Vector arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
