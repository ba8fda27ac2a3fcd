"""Statistical models of the electorate. Each is fitted on aggregated counts rather than on individual voters."""
