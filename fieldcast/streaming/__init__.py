"""Incremental landing with Structured Streaming: raw deliveries are read as file streams and
merged micro-batch by micro-batch into current tables, the latest delivery of each record
winning, with progress checkpointed so stops and restarts neither lose nor repeat rows."""
