"""PII detection and redaction using validated regex patterns and a skip-chain conditional random field (CRF)."""
