"""DataFrame -> DataFrame transforms: decoding, cleaning, scoring, monitoring, reconciling."""
