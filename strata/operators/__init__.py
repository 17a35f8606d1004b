"""DataFrame -> DataFrame building blocks: marts, joins, ranking, profiles, dedup, sketches,
graph components, sampling and models."""
