"""Restartable Structured Streaming jobs that update results incrementally as files arrive."""
