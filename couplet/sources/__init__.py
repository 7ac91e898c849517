"""Sources and sinks: declared schemas, table readers, ingest with
quarantine, submission files and artefact stores."""
