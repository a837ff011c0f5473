"""DataFrame-to-DataFrame transformations, independent of where inputs and outputs are stored."""
