"""The arrivals star schema: staging, dimensions, bridge, fact, analysis and the stored
warehouse with its monthly refresh."""
