"""DataFrame transformations shared by the offline and live jobs."""
