"""DataFrame operators: decoding, sequencing, trailing windows and detectors."""
