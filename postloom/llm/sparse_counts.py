"""Compact serialization of sorted (id, count) arrays that are sent to many tasks.

Ids are delta-encoded. Deltas and counts are mostly small, so after grouping bytes by significance,
nearly all byte planes except the lowest compress to a negligible size.
"""

import numpy as np
import zstandard

INT64_DTYPE = np.dtype("<i8")


def pack_counts(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Sort and delta-encode 64-bit ids, then compress them with their counts."""
    order = np.argsort(ids)
    values = np.concatenate(
        [np.diff(ids[order], prepend=0), counts[order]], dtype=INT64_DTYPE
    )
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, INT64_DTYPE.itemsize).T.tobytes()
    )


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the ids, in ascending order, and their counts."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        INT64_DTYPE.itemsize, -1
    )
    deltas, counts = planes.T.ravel().view(INT64_DTYPE).reshape(2, -1)
    return np.cumsum(deltas), counts
