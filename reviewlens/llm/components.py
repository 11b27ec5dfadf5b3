"""Connected components whose rounds are kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.llm.tables import keep
from reviewlens.operators import components


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node of the pairs ``(a, b)``; the smallest node names the component."""
    return components.connected_components(pairs, lambda rounds: keep(rounds, "components"))
