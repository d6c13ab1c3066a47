"""DataFrame-to-DataFrame transformations, independent of storage paths other than scratch space."""
