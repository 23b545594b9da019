"""Column functions that run NumPy code over the texts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters handled at once; a longer text is handled alone.
BATCH_CHARS = 500_000


def let_workers_import() -> None:
    """Gives Python workers the folder of this package, in case only the caller's path has it."""
    environment = SparkSession.active().sparkContext.environment
    environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def _parts(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where to cut texts of these lengths into parts of about ``BATCH_CHARS`` characters."""
    cuts = [0, *np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_CHARS)) + 1, len(lengths)]
    return zip(cuts, cuts[1:], strict=False)


def batched(column: pd.Series) -> Iterator[list[str]]:
    """The texts of a column in lists of about ``BATCH_CHARS`` characters, null as empty; one list at least."""
    texts = column.fillna("")
    for first, last in _parts(texts.str.len().to_numpy()):
        yield texts.iloc[first:last].tolist()


def text_udf(score: Callable[[list[str]], pd.DataFrame], returns: str) -> Callable[..., Column]:
    """A column function that applies ``score`` to texts, about ``BATCH_CHARS`` characters at a time.

    Null texts are passed as empty ones.  Only the text column goes through Python.
    """

    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            yield pd.concat([score(texts) for texts in batched(column)], ignore_index=True)

    let_workers_import()
    return F.pandas_udf(run, returns)


def as_lists(entries: list[np.ndarray]) -> pa.Array:
    """32-bit numbers of each entry as one Arrow array of lists, without Python numbers."""
    ends = np.cumsum([0, *map(len, entries)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *entries]))


def arrow_text_udf(convert: Callable[[list[str]], pa.Array], returns: str) -> Callable[..., Column]:
    """As ``text_udf``, for results larger than their texts: arrays that are passed on in small parts.

    ``convert`` returns an Arrow array with one entry for each text.  Each part leaves the worker
    before the next ``BATCH_CHARS`` characters are converted, so memory doesn't follow the batch.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for first, last in _parts(pa.compute.utf8_length(column).fill_null(0).to_numpy(zero_copy_only=False)):
                yield convert([text or "" for text in column[first:last].to_pylist()])

    let_workers_import()
    return F.arrow_udf(run, returns)
