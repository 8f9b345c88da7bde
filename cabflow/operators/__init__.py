"""DataFrame-to-DataFrame transforms. They take no paths and write no output."""
