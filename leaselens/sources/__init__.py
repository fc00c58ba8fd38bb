"""Readers and writers: raw JSON exports, lossless CSV and atomically published outputs."""
