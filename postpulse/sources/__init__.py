"""Input table schemas, validated reads and decoding of raw collector lines."""
