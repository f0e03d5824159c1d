"""Full rebuild of the first-day feature tables and the score table.

The features are written first and the score is made from what was written, so
no feature is computed twice.  Each output is published only after it is
complete, so a failed run leaves the earlier tables readable and a rerun starts
over with the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .plans import sofa
from .sources.sinks import materialize_table


def refresh_first_day_tables(inp: sofa.Inputs, out_root: str) -> dict[str, DataFrame]:
    """Replaces the seven feature tables and ``sofa_first_day``; returns the new tables by name."""
    written = {name: materialize_table(model(), f"{out_root}/{name}") for name, model in sofa.first_day_models(inp).items()}
    written["sofa_first_day"] = materialize_table(sofa.sofa_first_day(inp, written=written), f"{out_root}/sofa_first_day")
    return written
