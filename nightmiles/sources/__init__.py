"""Readers and writers: input tables, device folders, the fact table and published outputs."""
