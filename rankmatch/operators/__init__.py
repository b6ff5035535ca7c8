"""DataFrame -> DataFrame operators: decoding, validation, pooling, pairing, matching."""
