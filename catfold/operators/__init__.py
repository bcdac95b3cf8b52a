"""DataFrame -> DataFrame steps of the categorisation, corpus and evaluation jobs."""
