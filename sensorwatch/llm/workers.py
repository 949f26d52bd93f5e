"""Memory of Python workers, which outlive the tasks that they run."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def releasing(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches of a task; after the last, memory that Arrow holds for reuse goes back to the
    system, where later stages without Python need it."""
    yield from batches
    pa.default_memory_pool().release_unused()
