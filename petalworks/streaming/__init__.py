"""The medallion layers as Structured Streaming queries that resume from their checkpoints."""
