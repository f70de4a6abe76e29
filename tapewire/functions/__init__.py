"""Column functions: wire decoders and time conversions."""
