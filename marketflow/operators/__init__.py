"""DataFrame-to-DataFrame steps: bars, analytics, panels, universe, vendor, posts, mentions, dimension, sketches, models."""
