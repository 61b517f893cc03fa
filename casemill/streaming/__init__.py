"""Streaming jobs that update results incrementally as sheet rows, workbooks and files arrive."""
