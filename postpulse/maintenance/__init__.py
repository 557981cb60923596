"""Tables that are updated incrementally, batch by batch, rather than rebuilt."""
