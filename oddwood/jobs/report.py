"""Job diagnostics, written to stderr so that stdout is reserved for results."""

import sys
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from oddwood.operators.headers import Header
from oddwood.operators.numeric_csv import BAD, BLANK, HEADER, KINDS, RECORD


def note(message: str) -> None:
    """Print a message to stderr."""
    print(message, file=sys.stderr)


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Print the first `num_rows` rows to stderr as a table."""
    with redirect_stdout(sys.stderr):
        print(title)
        df.show(num_rows, truncate=100)


def show_schema(title: str, df: DataFrame) -> None:
    """Print the schema to stderr."""
    note(f"{title}\n{df.schema.treeString()}")


def select_header(candidates: list[Header]) -> list[str] | None:
    """Return the top-ranked header's column names, if any, and report conflicting headers."""
    for names, occurrences in candidates[1:]:
        note(
            f"Ignored a different header, found {occurrences} times: {','.join(names)[:500]}"
        )
    return candidates[0].names if candidates else None


class LineCounter:
    """Counts classified lines by kind with an `Observation`, so the files are read only once."""

    def __init__(self, classified_df: DataFrame):
        self._observation = Observation()
        counts = (F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS)
        self.lines = classified_df.observe(self._observation, *counts)

    @property
    def counts(self) -> dict[str, int]:
        """Line counts by kind. Access only after the first action that reads all of `lines`."""
        return dict.fromkeys(KINDS, 0) | self._observation.get

    def report(self) -> None:
        """Print the line counts to stderr."""
        counts = self.counts
        note(
            f"Accepted {counts[RECORD]} lines. Not accepted: {counts[BAD]} bad lines, "
            f"{counts[HEADER]} headers and {counts[BLANK]} blank lines."
        )
