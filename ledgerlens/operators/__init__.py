"""DataFrame building blocks: incremental load, keyed updates, embedding, model, quality."""
