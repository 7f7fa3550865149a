"""Readers and writers: image files and packs, tables, snapshots, annotations, models and reports."""
