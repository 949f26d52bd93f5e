"""Sources and sinks: topic records (Kafka or a folder of files), the typed
reading archive, threshold rules from CSV and from uploaded rule sheets."""
