"""Analytics on the flat claim feed, which has one row per delivered claim."""
