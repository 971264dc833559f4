"""Column builders: product labels, time-zone and epoch conversions, reference parsing, value remapping."""
