"""Plan building blocks: ordered scans per key and skew-aware joins."""
