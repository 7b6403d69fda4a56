"""Readers: the raw tables, files in several formats, the reservation export,
document exports and warehouse tables over JDBC."""
