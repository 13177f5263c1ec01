"""Column helpers. Names come from source files and may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column named exactly `name`."""
    return F.col(quoted(name))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that Catalyst does not inline and recompute it in downstream filters."""
    return F.explode(F.array(expr))
