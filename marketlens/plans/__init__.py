"""Jobs: each reads a raw snapshot directory and returns one result DataFrame,
or builds and publishes a layer."""
