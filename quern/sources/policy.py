"""What a reader does with rejected lines: set them aside (default), or fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RejectedLines(ValueError):
    """Raised when a reader meets a line it cannot parse and rejects are not allowed.

    ``path`` and ``line_no`` name the first such line.
    """

    def __init__(self, path: str, line_no: int, line: str):
        super().__init__(f"{path}:{line_no}: cannot parse {line!r}")
        self.path, self.line_no = path, line_no


def require_accepted(*classified: DataFrame) -> None:
    """Raise ``RejectedLines`` if any of the classified line tables holds a rejected line.

    The error names the first one: the least path, then the least line
    number, over all tables, whatever order Spark reads them in.
    """
    found = []
    for lines in classified:
        place = F.struct("path", "line_no", "line")
        first = lines.where(F.col("kind") == "rejected").agg(F.min(place).alias("first")).first()["first"]
        if first is not None:
            found.append(first)
    if found:
        raise RejectedLines(*min(found, key=lambda r: (r["path"].encode(), r["line_no"])))


def accepted_rows(classified: DataFrame, on_error: str = "set_aside") -> DataFrame:
    """The accepted rows of a classified line table.

    ``on_error='set_aside'`` (or ``'drop'``) returns them as they are; the
    rejected lines stay available from the same classification.
    ``on_error='fail'`` raises first if there are any (see ``require_accepted``).
    """
    if on_error not in ("set_aside", "drop", "fail"):
        raise ValueError(f"on_error must be 'set_aside', 'drop' or 'fail', not {on_error!r}")
    if on_error == "fail":
        require_accepted(classified)
    return classified.where(F.col("kind") == "accepted")
