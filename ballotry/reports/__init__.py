"""Results, breakdowns and turnout. Window functions here run on aggregated rows, never on individual votes."""
