"""Match proposals for records left unmatched by the core rules. Proposals never modify matches."""
