"""What a worker process remembers from one task to the next.

Spark hands a worker process from job to job, so what one kind of work has
remembered would take memory from all that follow. A process therefore
remembers for one kind of work at a time.
"""

from __future__ import annotations

from collections.abc import Hashable

import pyarrow as pa

_memories: dict[Hashable, dict] = {}


def memory_of(work: Hashable) -> dict:
    """The dictionary that the tasks of ``work`` share in this process; those of other work are emptied."""
    if work not in _memories:
        forget()
        _memories[work] = {}
    return _memories[work]


def forget() -> None:
    """Empties what earlier work remembers in this process, and hands back what Arrow holds unused."""
    for memory in _memories.values():
        memory.clear()
    _memories.clear()
    pa.default_memory_pool().release_unused()
