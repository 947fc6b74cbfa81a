"""Readers and writers: warehouse tables, text files, workbooks, databases and published outputs."""
