"""Structured Streaming jobs that keep the lake and its reports current as files land."""
