"""Tweet analysis: cleaning, sentiment, language, term weights and topics."""
