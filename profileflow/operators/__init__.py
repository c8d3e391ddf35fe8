"""DataFrame operators: validation, flattening, decoding, keys and reports."""
