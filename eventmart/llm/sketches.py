"""Document fingerprints as threshold-scaled sketches.

A sketch keeps the hash of every shingle that falls below a fixed fraction of
the hash range, so sketches of very unequal texts stay comparable: containment
and resemblance come straight from the kept hashes, and the sketch of several
texts together is the union of theirs. The fraction is the same for all texts.
A text of n characters keeps about n / 4 hashes, so estimates for texts of
under a hundred characters are rough, and a very short one may keep none.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

#: Characters of a shingle, and the kept fraction of the hash range.
SHINGLE = 16
FRACTION = 1 / 4

#: Hashes have 32 bits; those below this one are kept.
LIMIT = int(2**32 * FRACTION)

#: Multipliers that tell the places within a shingle apart.
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of all shingles in order; a shorter text is filled up with zeros to one shingle, an empty one has none."""
    if not text:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(max(SHINGLE, len(codes)), np.uint64)
    hashes[: len(codes)] = codes
    for step, odd in zip((1, 2, 4, 8), ODD, strict=True):
        hashes = hashes[:-step] * odd + hashes[step:]
    return (mixed(hashes) >> np.uint64(32)).astype(np.uint32)


def sketch(text: str) -> np.ndarray:
    """The kept shingle hashes of a text in ascending order."""
    hashes = shingle_hashes(text)
    return np.unique(hashes[hashes < LIMIT])


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together, from theirs."""
    return np.union1d(a, b)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two sketches without hashes, which are equal."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first kept none."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def written(kept: np.ndarray) -> str:
    return base64.b64encode(kept.astype("<u4").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def compared(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprints of several text columns, and how much those of ``others`` resemble that of ``text``.

    Every text column c is replaced by ``c_fingerprint``, and each of the
    others also gets ``near_c`` (0 to 1); all other columns stay. One row comes
    out for each that goes in. A null text counts as empty. The fingerprint of
    a text that keeps no hash is the empty string, and two of those are alike.
    """
    texts = [text, *others]
    kept = [c for c in rows.columns if c not in texts]
    schema = StructType([rows.schema[c] for c in kept])
    for name in texts:
        schema = schema.add(f"{name}_fingerprint", StringType())
    for name in others:
        schema = schema.add(f"near_{name}", DoubleType())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                found = [[sketch(t or "") for t in batch[c].to_pylist()] for c in texts]
                columns = [batch[c] for c in kept]
                columns += [pa.array(map(written, sketches), pa.string()) for sketches in found]
                columns += [pa.array(map(resemblance, found[0], other), pa.float64()) for other in found[1:]]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(compare, schema)
