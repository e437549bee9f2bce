"""Profile FHIR JSON and transform it into Bronze (raw resources), Silver (typed tables) and Gold (reports)."""
