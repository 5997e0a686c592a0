SELECT * FROM fraud_decisions WHERE expires_at > epoch(TIMESTAMP '2024-10-01')
