"""Sources with explicit schemas: topics, broker archives, text files and Kafka."""
