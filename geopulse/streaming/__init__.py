"""Streaming: replayed arrival batches, snapshot and document sinks, restart-safe counts."""
