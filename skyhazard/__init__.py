"""Flight telemetry and aviation weather analytics on Apache Spark."""
