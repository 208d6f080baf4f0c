"""Jobs: each one reads the raw tables under a folder and returns a result
DataFrame; ``pipeline`` writes the monitor's outputs as tables."""
