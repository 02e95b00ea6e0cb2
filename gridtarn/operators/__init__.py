"""Generic DataFrame and table operations, independent of the grid domain and its schemas."""
