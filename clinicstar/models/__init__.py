"""Models trained on the star schema: cost, frequent visitors, segments, demand and linkage."""
