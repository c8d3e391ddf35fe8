"""Writers: topic messages, JSON dumps and the keyed users table."""
