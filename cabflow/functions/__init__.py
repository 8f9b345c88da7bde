"""Column expressions for timestamps, ride metrics, CSV cells, message frames and Avro payloads."""
