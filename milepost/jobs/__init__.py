"""Batch entry points. Each job takes a SparkSession and paths, then reads, transforms and writes."""
