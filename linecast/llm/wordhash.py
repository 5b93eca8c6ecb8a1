"""Word and shingle hashes of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Characters of text hashed at once; bounds a task's memory (a single longer text is taken alone).
CHUNK = 4_000_000
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                      0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIERS[0]
    return h ^ (h >> np.uint64(29))


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, one text after the other, and where each text
    starts (with the total at the end)."""
    lists = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]  # of bytes: ASCII rules
    starts = np.r_[0, np.cumsum([len(x) for x in lists], dtype=np.int64)]
    words = np.array([w for x in lists for w in x], dtype=object)
    return (pd.util.hash_array(words, categorize=True) if len(words) else np.empty(0, np.uint64)), starts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position."""
    n = len(words) - length + 1
    return mixed(sum((words[k : k + n] * MULTIPLIERS[k] for k in range(length)), np.uint64(length))) if n > 0 else np.empty(0, np.uint64)


def chunks(frame: pd.DataFrame, text: str = "text") -> Iterator[pd.DataFrame]:
    """Slices of a frame with about ``CHUNK`` characters of text each."""
    size = frame[text].str.len().fillna(0).cumsum() // CHUNK
    for _, part in frame.groupby(size.to_numpy(), sort=False):
        yield part
