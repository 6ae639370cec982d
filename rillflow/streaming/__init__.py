"""Structured Streaming: the per-batch runner, per-key state and the jobs as streams."""
