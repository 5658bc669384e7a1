"""Road, rail and airport data jobs on Apache Spark."""
