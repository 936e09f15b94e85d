"""64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42
#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        part = hashes[at : at + AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: list[str], shingle: int) -> dict[str, np.ndarray]:
    """Fingerprints as signed 64-bit numbers."""
    return {"fingerprint": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}
