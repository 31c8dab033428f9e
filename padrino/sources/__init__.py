"""Readers and writers: declared-schema table access and versioned stores."""

from padrino.sources.tables import Tables, bounded_broadcast
from padrino.sources.snapshots import SnapshotStore, AppendStore

__all__ = ["Tables", "bounded_broadcast", "SnapshotStore", "AppendStore"]
