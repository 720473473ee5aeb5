"""DataFrame -> DataFrame operators of the lending domain."""
