"""Topic throughput and consumer lag, from broker offsets that are sampled every few seconds."""
