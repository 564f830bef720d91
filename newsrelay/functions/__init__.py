"""Column expressions: JSON fields of messages, time, text and vectors."""
