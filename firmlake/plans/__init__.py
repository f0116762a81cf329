"""Jobs that perform I/O and manage state: extraction, loading, building, publishing and serving."""
