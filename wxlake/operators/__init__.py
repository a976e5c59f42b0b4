"""DataFrame to DataFrame transforms of the lake, from landed responses to reports."""
