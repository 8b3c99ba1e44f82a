"""DataFrame-to-DataFrame operators of each warehouse layer."""
