"""DataFrame -> DataFrame transforms over ticks, statistics and scores."""
