"""DataFrame-to-DataFrame transformations that do not modify the data lake."""
