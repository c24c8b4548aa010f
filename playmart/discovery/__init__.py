"""Pattern mining on listening history: song transitions, artist affinity and listener similarity."""
