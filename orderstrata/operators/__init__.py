"""DataFrame-to-DataFrame transformations and reports. None reads or writes a named table."""
