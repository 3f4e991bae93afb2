"""Writers: tables, partition commits, upserts, topic messages and key-value hashes."""
