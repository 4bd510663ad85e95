"""Risk categories, defined as named, contiguous ranges of the risk score."""

from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, get, isnull, lit, when

UNSCORED = "unscored"


@dataclass(frozen=True)
class RiskBands:
    """Risk bands 1 to n, split at the thresholds in `cuts`.

    Each threshold is the inclusive lower bound of the next band. Band 0 means unscored.
    """

    names: tuple[str, ...]
    cuts: tuple[int | Decimal, ...]

    def __post_init__(self) -> None:
        if len(self.names) != len(self.cuts) + 1:
            raise ValueError(
                f"{len(self.cuts)} cuts need {len(self.cuts) + 1} band names"
            )
        if any(low >= high for low, high in pairwise(self.cuts)):
            raise ValueError(f"band cuts must ascend: {self.cuts}")

    @property
    def categories(self) -> tuple[str, ...]:
        """Category names indexed by band number, starting at 0."""
        return (UNSCORED, *self.names)

    def band_no(self, risk_column: str = "risk") -> Column:
        band_expr = when(isnull(risk_column), 0)
        for band_no, threshold in enumerate(self.cuts, start=1):
            band_expr = band_expr.when(col(risk_column) < threshold, band_no)
        return band_expr.otherwise(len(self.names))

    def category(self, band_column: str = "band_no") -> Column:
        return get(lit(list(self.categories)), band_column)


DEFAULT_BANDS = RiskBands(
    names=("low", "medium", "high", "highest"), cuts=(25, 75, 150)
)
