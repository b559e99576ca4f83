"""Jobs grouped by domain. They take DataFrames and folder paths, so they run on any source."""
