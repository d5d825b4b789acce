"""Column expressions for embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayweave.functions.numbers import is_finite

_MAX_QUANTIZED_VALUE = 2.0**63 - 2.0**32


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether every element is a finite number, or null for a null vector."""
    return F.forall(vector, lambda x: is_finite(x.cast("double")).eqNullSafe(True))


def quantize(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Quantize each element to `floor(element * scale) + offset`. `offset` must be below 2^32.

    Non-finite elements become null. Values that would overflow a long are clamped just inside
    its range.
    """

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        clamped = F.greatest(
            F.least(scaled, F.lit(_MAX_QUANTIZED_VALUE)), F.lit(-_MAX_QUANTIZED_VALUE)
        )
        return F.when(is_finite(element.cast("double")), F.floor(clamped) + offset)

    return F.transform(vector, quantize_element)
