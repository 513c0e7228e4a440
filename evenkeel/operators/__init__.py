"""DataFrame transformations on table rows. None of them writes to a store."""
