"""Table readers, feed decoders and sinks."""
