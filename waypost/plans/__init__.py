"""The catalogue's business logic as DataFrame transformations, independent of paths and sinks."""
