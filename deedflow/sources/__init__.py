"""Read extracts, publish snapshots and materialize intermediate results in shared storage."""
