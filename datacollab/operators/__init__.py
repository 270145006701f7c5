"""DataFrame-to-DataFrame operators of the clean room."""
