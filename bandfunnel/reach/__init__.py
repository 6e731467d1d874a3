"""Campaign reach: exact audience overlap and coverage, and low-cost estimates from sketches."""
