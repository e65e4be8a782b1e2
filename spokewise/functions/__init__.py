"""Column expressions composed from Spark built-ins. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's own functions do."""
    return F.col(col) if isinstance(col, str) else col
