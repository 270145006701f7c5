"""Small helpers for Python functions that run over texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Characters handled at once: word lists take many times the text's memory.
SLICE_CHARS = 1 << 21
# Distinct words remembered by one Python worker.
CACHE_WORDS = 1_000_000


def slices(frames: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """Cuts batches into frames of about ``SLICE_CHARS`` characters of whole texts."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0)
        part = ((sizes.cumsum() - sizes) // SLICE_CHARS).astype(int)
        for _, piece in frame.groupby(part, sort=True):
            yield piece


def map_texts(docs: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Applies ``function`` to frames of whole rows, a bounded amount of text at a time."""

    def run(frames):
        for frame in slices(frames):
            yield function(frame)

    return docs.mapInPandas(run, schema)


_kept: dict[str, object] = {}


def kept(key: str, make: Callable[[], object]) -> object:
    """An object that a Python worker keeps for later tasks of the same kind.

    It is let go as soon as a task of another kind keeps something, so a worker
    that serves one stage after another never holds the tools of all.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class WordCache(dict):
    """What was computed for a word; forgets everything when it is full."""

    def __init__(self, most: int = CACHE_WORDS):
        super().__init__()
        self.most = most

    def make_room(self, more: int) -> None:
        if len(self) + more > self.most:
            self.clear()
