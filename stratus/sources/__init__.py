"""Reading and writing the raw store and the stored layers."""
