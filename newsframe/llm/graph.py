"""Groups of sorted rows inside tasks, and components of small link matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of complete groups with the groups' bounds, from rows sorted by ``keys`` (whole numbers)."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0] if batch.num_rows else rest
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero(np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0)))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        rest = batch.slice(starts[-1])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def leaders(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's component, from a symmetric matrix of links."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        if (least == label).all():
            return label
        label = least
