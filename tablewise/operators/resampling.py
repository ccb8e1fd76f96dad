"""How far a share measured on some rows could be off by chance.

Drawing the rows of a group again and again with replacement needs no rows: how often
each outcome comes up follows from how often it occurs. So groups of any size are
counted once in Spark, and only their counts are drawn from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DRAWS = 20_000


def resampled_range(n_rows: Column, raised: Column, lowered: Column | None = None, seed: int = 42, level: float = 0.95) -> Column:
    """The middle ``level`` of the mean over redrawn rows, as ``low`` and ``high``.

    Of ``n_rows`` rows, ``raised`` count 1, ``lowered`` count -1 and the others 0. Equal
    counts give equal ranges, whatever the layout; no rows give NULL.
    """

    @F.pandas_udf("low double, high double")
    def limits(n: pd.Series, up: pd.Series, down: pd.Series) -> pd.DataFrame:
        out = []
        for rows, plus, minus in zip(n, up, down):
            if not rows:
                out.append((None, None))
                continue
            rng = np.random.default_rng([seed, int(rows), int(plus), int(minus)])
            drawn = rng.multinomial(int(rows), [plus / rows, minus / rows, max(0.0, (rows - plus - minus) / rows)], DRAWS)
            means = (drawn[:, 0] - drawn[:, 1]) / rows
            out.append(tuple(np.quantile(means, [(1 - level) / 2, (1 + level) / 2])))
        return pd.DataFrame(out, columns=["low", "high"], dtype="float64")

    return limits(n_rows.cast("long"), raised.cast("long"), (F.lit(0) if lowered is None else lowered).cast("long"))
